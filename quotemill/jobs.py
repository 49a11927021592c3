"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quotemill.plans import (
    analysis,
    deliveries,
    forecasting,
    history,
    ingest,
    learning,
    quality,
    refresh,
    steps,
    studies,
)
from quotemill.streaming import bars, monitors

_JOB_MODULES = (
    refresh,
    ingest,
    analysis,
    quality,
    deliveries,
    history,
    forecasting,
    studies,
    learning,
    bars,
    monitors,
    steps,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all stock price jobs, keyed by name."""
    return jobs_in(*_JOB_MODULES)


def jobs_in(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
