"""Registry of all bank jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    exploration,
    features,
    feedback,
    ingest,
    models,
    preparation,
    reviews,
    sampling,
    scoring,
    statistics,
    streams,
    study,
)

JOB_MODULES = (
    study,
    ingest,
    exploration,
    statistics,
    preparation,
    features,
    sampling,
    models,
    reviews,
    scoring,
    streams,
    feedback,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
