"""Format forecast summaries for logs, reports and chart titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_number, format_string, lit, replace

# Templates for the per-series summary and the overall summary at the end of a run.
_CHANGE_SUMMARY_TEMPLATE = "Forecast %s%% change over next %d days, from %s to %s"
_OVERALL_SUMMARY_TEMPLATE = "Averages for %d %s with last update at %s are: past %s %s, forecast %s %s, change %s%%"
_NULL_PLACEHOLDER = "n/a"


def format_one_decimal(value: Column, thousands: bool = True) -> Column:
    """Format a number with one decimal place, such as ``1,234.5``, or as ``n/a`` if null."""
    text = format_number(value, 1)
    return coalesce(
        text if thousands else replace(text, lit(",")), lit(_NULL_PLACEHOLDER)
    )


def format_change_summary(
    past: Column, forecast: Column, change: Column, periods: int
) -> Column:
    """Format the forecast change for one series. ``change`` is a fraction, not a percentage."""
    return format_string(
        _CHANGE_SUMMARY_TEMPLATE,
        format_one_decimal(100 * change),
        lit(periods),
        format_one_decimal(past),
        format_one_decimal(forecast),
    )


def format_overall_summary(
    count: Column,
    last_date: Column,
    past: Column,
    forecast: Column,
    change_pct: Column,
    *,
    subjects: str,
    measure: str,
) -> Column:
    """Format the average forecast change in ``measure`` across ``count`` ``subjects``."""
    return format_string(
        _OVERALL_SUMMARY_TEMPLATE,
        count,
        lit(subjects),
        coalesce(last_date.cast("string"), lit(_NULL_PLACEHOLDER)),
        lit(measure),
        format_one_decimal(past, thousands=False),
        lit(measure),
        format_one_decimal(forecast, thousands=False),
        format_one_decimal(change_pct, thousands=False),
    )
