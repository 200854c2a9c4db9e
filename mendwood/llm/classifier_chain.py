"""Classifier chain of sparse logistic regressions (Read et al., 2009), with earlier predictions as extra features.

Each link is trained on out-of-fold probabilities for the preceding categories. Their errors match those on unseen
text, so the link learns how much weight to give them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_FOLD = -1
# Sorted feature indices available to each link, keyed by (category index, held-out fold).
SelectedFeatures = Mapping[tuple[int, int], np.ndarray]


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def restricted(self, columns: np.ndarray) -> "Features":
        """Select `columns`, which must be in ascending order, and reindex them from zero."""
        mask = np.isin(self.columns, columns, kind="table")
        reindexed = np.searchsorted(columns, self.columns[mask])
        return Features(
            self.rows[mask], reindexed, self.values[mask], self.n_rows, len(columns)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.n_columns
        )


@dataclass(frozen=True)
class ChainSettings:
    """Training hyperparameters. Each link uses the top `n_cues` features for its category, with L1 penalty `l1`."""

    n_folds: int = 3
    n_cues: int = 2000
    l1: float = 0.1
    n_iterations: int = 150
    learning_rate: float = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Link:
    """Linear model for one category. Weights are ordered: selected features (`cues`), earlier probabilities, bias."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        columns: np.ndarray,
        settings: ChainSettings,
    ) -> "Link":
        """Fit by projected RMSProp on the rows whose label is not NaN.

        Text feature weights are constrained to be non-negative, so benign text cannot offset toxic content.
        """
        is_labelled = ~np.isnan(labels)
        sparse = features.restricted(columns)
        dense = np.column_stack([prev_probs, np.ones(len(labels))])
        weights = np.zeros(len(columns) + dense.shape[1])
        weights[-1] = np.log(((labels == 1).sum() + 0.5) / ((labels == 0).sum() + 1))
        sparse_weights = weights[: len(columns)]
        dense_weights = weights[len(columns) :]
        squared_grads = np.ones(len(weights))
        for learning_rate in np.linspace(
            settings.learning_rate, 0, settings.n_iterations, endpoint=False
        ):
            errors = np.where(
                is_labelled,
                sigmoid(sparse.times(sparse_weights) + dense @ dense_weights) - labels,
                0,
            )
            gradient = np.concatenate(
                [sparse.transposed_times(errors) + settings.l1, errors @ dense]
            )
            squared_grads = 0.9 * squared_grads + gradient**2
            weights -= learning_rate * gradient / np.sqrt(squared_grads + 1e-2)
            np.maximum(sparse_weights, 0, out=sparse_weights)
        return cls(columns, weights)

    def probabilities(self, features: Features, prev_probs: np.ndarray) -> np.ndarray:
        n_features = len(self.cues)
        text_logits = features.restricted(self.cues).times(self.weights[:n_features])
        return sigmoid(
            text_logits + prev_probs @ self.weights[n_features:-1] + self.weights[-1]
        )


def fit_chain(
    features: Features,
    labels: np.ndarray,
    folds: np.ndarray,
    selected: SelectedFeatures,
    settings: ChainSettings,
) -> tuple[Link, ...]:
    """Fit one link per column of `labels`, in order. Labels are 0, 1 or NaN (unknown); `folds` has each row's fold."""
    links, prev_probs = [], np.empty((len(labels), 0))
    for i, target in enumerate(labels.T):
        links.append(
            Link.fit(features, prev_probs, target, selected[i, NO_FOLD], settings)
        )
        if len(links) < labels.shape[1]:
            out_of_fold = np.empty(len(labels))
            for fold in range(settings.n_folds):
                held_out = folds == fold
                link = Link.fit(
                    features,
                    prev_probs,
                    np.where(held_out, np.nan, target),
                    selected[i, fold],
                    settings,
                )
                out_of_fold[held_out] = link.probabilities(features, prev_probs)[
                    held_out
                ]
            prev_probs = np.column_stack([prev_probs, out_of_fold])
    return tuple(links)


def predict_chain_probabilities(
    links: tuple[Link, ...], features: Features
) -> np.ndarray:
    """Predict the probability of every category for each row of `features`."""
    probs = np.empty((features.n_rows, 0))
    for link in links:
        probs = np.column_stack([probs, link.probabilities(features, probs)])
    return probs
