"""Registry of jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shortlist.plans import (
    affinity,
    blend_quality,
    blending,
    features,
    full_run,
    ingest,
    key_statistics,
    match_quality,
    matching,
    refresh,
    results,
    splits,
    training,
)
from shortlist.streaming import answers, log_tables, models

_MODULES = (
    ingest,
    splits,
    key_statistics,
    matching,
    match_quality,
    affinity,
    refresh,
    features,
    training,
    blending,
    blend_quality,
    results,
    full_run,
    log_tables,
    answers,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
