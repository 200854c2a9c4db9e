"""Registry of the jobs that can be run by name, grouped into modules by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from mendwood.plans import (
    cleaning,
    evaluation,
    exports,
    feature_reports,
    features,
    model_selection,
    saved_models,
    streams,
    training,
    uploads,
)

JOB_MODULES = (
    exports,
    uploads,
    cleaning,
    features,
    feature_reports,
    training,
    model_selection,
    saved_models,
    evaluation,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each module lists its jobs in `__all__`."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }
