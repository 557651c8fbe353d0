"""Monitor the county report feed for latency, coverage and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriescast.functions.dates import to_epoch_days
from seriescast.operators import reports
from seriescast.plans.tables import (
    COUNTY_KEYS,
    MEASURES,
    STATE,
    table,
    load_latest_reports,
)


def audit_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each county's cumulative counts for decreases, date gaps, nulls and lost increments."""
    return reports.audit_totals(
        load_latest_reports(spark, data_dir), COUNTY_KEYS, MEASURES
    )


def report_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's date and arrival time to epoch days and compute the reporting delay."""
    report_times_df = table(spark, data_dir, "county_reports").select(
        "report_id", "date", "received_at"
    )
    date_days, received_days = (
        to_epoch_days(col(name), report_times_df.schema[name].dataType)
        for name in ("date", "received_at")
    )
    return report_times_df.distinct().select(
        "report_id",
        date_days.alias("date_days"),
        received_days.alias("received_days"),
        (received_days - date_days).alias("delay_days"),
    )


def approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct states and counties reporting each week and overall."""
    key_groups = {"n_states": STATE, "n_counties": COUNTY_KEYS}
    return reports.approx_weekly_distinct_counts(
        table(spark, data_dir, "county_reports"), key_groups
    )


def approx_increment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily case increments per state, as backlog detection thresholds."""
    increments_df = reports.with_increments(
        load_latest_reports(spark, data_dir), COUNTY_KEYS, ["cases"]
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return reports.approx_quantiles(increments_df, STATE, "daily_cases", quantiles)
