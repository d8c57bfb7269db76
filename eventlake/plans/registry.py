"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans import (
    asset_health,
    asset_series,
    deliveries,
    event_tables,
    fleet,
    sales_market,
    sales_register,
    sandboxes,
    streams,
)

_JOB_MODULES = (
    deliveries,
    event_tables,
    sandboxes,
    streams,
    asset_series,
    asset_health,
    fleet,
    sales_register,
    sales_market,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs keyed by function name. Jobs are the public functions defined in ``_JOB_MODULES``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
