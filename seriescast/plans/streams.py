"""Backfill each streaming job from its archived table, and return the table that it maintains.

The archive is replayed in several batches, in arbitrary order, and the job is stopped and restarted
between them. The tables and the checkpoint are written to the new directory ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from seriescast.operators.forecast import SUMMARY_COLUMNS
from seriescast.operators.models import fit
from seriescast.operators.series import get_lookback_date, build_histories
from seriescast.plans.district_forecasts import DISTRICT_BUCKETS
from seriescast.plans.tables import (
    COUNTY_KEYS,
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_CASES_ROLES,
    DISTRICT_KEYS,
    MEASURES,
    STATE,
    STATE_DEATHS_ROLES,
    load_export_lines,
    table,
)
from seriescast.sources.stored import (
    StoredTable,
    hash_partition_expr,
    month_partition_expr,
)
from seriescast.streaming import exports, forecasts, reports
from seriescast.streaming.replay import ReplaySource, replay
from seriescast.workspace import new_scratch_path, write_and_reload


def stream_count_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the county panel as export files of cases and deaths land in two directories."""
    output = output or new_scratch_path(spark, "count-files")
    sources = {
        measure: ReplaySource(lines.select("line"), ["line"], "text")
        for measure, lines in load_export_lines(spark, data_dir).items()
    }
    line_streams = {
        measure: exports.stream_lines(spark, source.path)
        for measure, source in sources.items()
    }
    panel = exports.join_export_streams(line_streams, COUNTY_KEYS)
    replay(
        exports.write_panel_stream(panel, f"{output}/panel"),
        f"{output}/checkpoint",
        *sources.values(),
    )
    return spark.read.schema(panel.schema).parquet(f"{output}/panel")


def stream_latest_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest counts per county and date from late, duplicate and corrected reports."""
    output = output or new_scratch_path(spark, "latest-counts")
    source = _create_report_source(spark, data_dir)
    counts = StoredTable(spark, f"{output}/counts", month_partition_expr())
    replay(
        reports.write_latest_reports_stream(source.stream(), counts, COUNTY_KEYS),
        f"{output}/checkpoint",
        source,
    )
    return counts.read().select(*COUNTY_KEYS, "date", "report_id", *MEASURES)


def stream_daily_increments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily increments from streaming reports, recomputing the day after a late report."""
    output = output or new_scratch_path(spark, "daily-increments")
    source = _create_report_source(spark, data_dir)
    increments = StoredTable(spark, f"{output}/increments", month_partition_expr())
    job = reports.write_increments_stream(
        source.stream(), increments, COUNTY_KEYS, MEASURES
    )
    replay(job, f"{output}/checkpoint", source)
    return increments.read().select(
        *COUNTY_KEYS, "date", *MEASURES, "daily_cases", "daily_deaths"
    )


def stream_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each state's daily new deaths and cases from the county reports."""
    output = output or new_scratch_path(spark, "state-history")
    source = _create_report_source(spark, data_dir)
    increments = StoredTable(spark, f"{output}/increments", month_partition_expr())
    history = StoredTable(spark, f"{output}/history", month_partition_expr())
    measures = STATE_DEATHS_ROLES.measures
    job = reports.write_totals_stream(
        source.stream(), increments, history, COUNTY_KEYS, STATE, measures
    )
    replay(job, f"{output}/checkpoint", source)
    return history.read().withColumnRenamed("n_entities", "n_counties")


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DISTRICT_BUCKETS,
) -> DataFrame:
    """Refresh each district's forecast summary as its daily rows stream in."""
    output = output or new_scratch_path(spark, "forecast-refresh")
    daily_df = table(spark, data_dir, "district_days")
    source = ReplaySource(
        daily_df.select(*DISTRICT_KEYS, "date", *MEASURES),
        [*DISTRICT_KEYS, year("date")],
    )
    history = StoredTable(
        spark,
        f"{output}/days",
        hash_partition_expr(DISTRICT_KEYS, buckets),
        sort_by=DISTRICT_KEYS,
    )
    summaries = StoredTable(
        spark, f"{output}/summaries", hash_partition_expr(DISTRICT_KEYS, buckets)
    )
    job = forecasts.write_forecast_stream(
        source.stream(), history, summaries, DEATHS_FROM_CASES_ROLES
    )
    replay(job, f"{output}/checkpoint", source)
    return summaries.read().select(*DISTRICT_KEYS, "n_obs", *SUMMARY_COLUMNS)


def stream_band_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watched_days: int = 90,
) -> DataFrame:
    """Stream the last ``watched_days`` days and check them against models fitted on earlier data."""
    output = output or new_scratch_path(spark, "band-alerts")
    daily_df = table(spark, data_dir, "district_days").select(
        *DISTRICT_KEYS, "date", "deaths"
    )
    is_monitored = col("date") > get_lookback_date(daily_df, watched_days)
    fitted = fit(
        build_histories(daily_df.where(~is_monitored), DEATHS_ONLY_ROLES),
        DEATHS_ONLY_ROLES,
    )
    models = write_and_reload(fitted.drop("points"), f"{output}/models")
    source = ReplaySource(daily_df, [*DISTRICT_KEYS, "date"])
    alerts = StoredTable(spark, f"{output}/alerts", month_partition_expr())
    job = forecasts.write_alerts_stream(
        source.stream().where(is_monitored), models, alerts, DEATHS_ONLY_ROLES
    )
    replay(job, f"{output}/checkpoint", source)
    return alerts.read()


def _create_report_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(table(spark, data_dir, "county_reports"), ["report_id"])
