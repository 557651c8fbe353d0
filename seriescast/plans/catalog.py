"""Look up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seriescast.plans import (
    county_panel,
    demand,
    district_backtests,
    district_forecasts,
    district_inputs,
    ingest,
    report_feed,
    state_forecasts,
    streams,
)

_JOB_MODULES = (
    state_forecasts,
    county_panel,
    ingest,
    report_feed,
    district_inputs,
    district_forecasts,
    district_backtests,
    demand,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
