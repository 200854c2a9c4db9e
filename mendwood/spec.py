"""Table specification for cleaning, featurization and classification."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from enum import Enum
from typing import NamedTuple

from mendwood.functions.dates import CALENDAR_FIELDS, DateReading


class Kind(str, Enum):
    """How an input column is cleaned and encoded in the feature vector."""

    TEXT = "text"
    """Free text, encoded as hashed TF-IDF weights. Rows with nulls are dropped."""

    CATEGORY = "category"
    """An unordered category, encoded as a dictionary index. Missing values form their own category."""

    NUMBER = "number"
    """A number or numeric string. Rows with any other value are dropped."""

    HEX = "hex"
    """A hexadecimal code such as a color, encoded as an integer (0 if invalid)."""

    DATE = "date"
    """A slash-separated date, encoded as five calendar fields (all 0 if unparseable). Rows with nulls are dropped."""


class Feature(NamedTuple):
    """A column of the cleaned table, with its source column and its slots in the feature vector."""

    name: str
    source: str
    kind: Kind
    slots: range


@dataclass(frozen=True)
class TableSpec:
    """Configuration that must match between training and inference.

    Attributes:
        label: the column to predict.
        inputs: the input columns to clean, mapped to their kinds, in the column order of the cleaned table.
        key: columns that identify a row, if any.
        classes: the labels to keep, matched exactly. None keeps all non-null labels.
        features: the cleaned columns that form the feature vector, in order. None uses all of them.
        date_prefixes: prefix overrides for a date's derived columns. Defaults to the date column's name.
        date_reading: the parsing mode for slash-separated dates.
        stop_words: the words excluded from text features. None uses Spark's English list.
        n_buckets: the number of hash buckets per text column.
        stop_table: the path of a Parquet table, of any size, whose `word` column overrides `stop_words`.
    """

    label: str
    inputs: Mapping[str, Kind]
    key: tuple[str, ...] = ()
    classes: tuple[str, ...] | None = None
    features: tuple[str, ...] | None = None
    date_prefixes: Mapping[str, str] = field(default_factory=dict)
    date_reading: DateReading = DateReading.CALENDAR
    stop_words: tuple[str, ...] | None = None
    n_buckets: int = 1000
    stop_table: str | None = None

    def __post_init__(self) -> None:
        if self.label in self.inputs:
            raise ValueError(f"The label {self.label} cannot also be an input.")
        unknown_features = [
            name for name in self.features or () if name not in self._sources()
        ]
        if unknown_features:
            raise ValueError(
                f"No input gives these features: {', '.join(unknown_features)}."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The label and input column names."""
        return (self.label, *self.inputs)

    def of_kind(self, *kinds: Kind) -> tuple[str, ...]:
        """Return the input columns of the given kinds."""
        return tuple(name for name, kind in self.inputs.items() if kind in kinds)

    def date_prefix(self, column: str) -> str:
        return self.date_prefixes.get(column, column)

    @property
    def layout(self) -> tuple[Feature, ...]:
        """The features in vector order."""
        sources = self._sources()
        layout, offset = [], 0
        for name in sources if self.features is None else self.features:
            kind = Kind(self.inputs[sources[name]])
            width = self.n_buckets if kind is Kind.TEXT else 1
            layout.append(
                Feature(name, sources[name], kind, range(offset, offset + width))
            )
            offset += width
        return tuple(layout)

    @property
    def n_slots(self) -> int:
        return sum(len(feature.slots) for feature in self.layout)

    def _sources(self) -> dict[str, str]:
        """Map each candidate feature column to its source input column."""
        sources = {}
        for column, kind in self.inputs.items():
            derived_cols = [
                f"{self.date_prefix(column)}_{name}" for name in CALENDAR_FIELDS
            ]
            sources.update(
                dict.fromkeys(derived_cols if kind == Kind.DATE else [column], column)
            )
        return sources

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Deserialize the output of `to_json`. Attributes with defaults may be omitted."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        values["inputs"] = {name: Kind(kind) for name, kind in values["inputs"].items()}
        values["date_reading"] = DateReading(
            values.get("date_reading", cls.date_reading)
        )
        return cls(**values)
