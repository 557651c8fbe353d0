"""Build, audit and store the panel of counts per county and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from seriescast.operators import panel
from seriescast.operators.reports import (
    REPORT_ORDER_COLUMNS,
    upsert_reports,
    split_by_received_time,
)
from seriescast.plans.tables import (
    COUNTY_KEYS,
    COUNTY_LABELS,
    MEASURES,
    STATE,
    STATE_DEATHS_ROLES,
    restore_exports,
    table,
    get_warehouse_source,
)
from seriescast.sources.stored import (
    StoredTable,
    hash_partition_expr,
    month_partition_expr,
)
from seriescast.workspace import new_scratch_path

STATE_BUCKETS = 16
COUNTY_DAY_KEYS = (*COUNTY_KEYS, "date")


def build_panel_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cumulative cases with deaths per county and day, from the JSON Lines exports."""
    joined_df = panel.join_measures(
        restore_exports(spark, data_dir).load(spark), COUNTY_KEYS
    )
    return joined_df.select(*COUNTY_DAY_KEYS, *COUNTY_LABELS, *MEASURES)


def build_panel_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cumulative cases with deaths per county and day, from the wide tables."""
    joined_df = panel.join_measures(
        get_warehouse_source(data_dir).load(spark), COUNTY_KEYS
    )
    return joined_df.select(*COUNTY_DAY_KEYS, *COUNTY_LABELS, *MEASURES)


def build_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases and deaths along with the cumulative totals for each county."""
    tables = get_warehouse_source(data_dir).load(spark)
    return panel.daily_panel(
        {name: counts.select(*COUNTY_KEYS) for name, counts in tables.items()},
        COUNTY_KEYS,
    )


def build_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily county increments into one series per state, for use as model input."""
    totals_df = panel.compute_daily_totals(
        get_warehouse_source(data_dir).load(spark), COUNTY_KEYS, STATE
    )
    return totals_df.select(*STATE, "date", *STATE_DEATHS_ROLES.measures)


def audit_measure_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counties that joining cases with deaths would drop, duplicate or mislabel."""
    problems_df = panel.find_join_problems(
        get_warehouse_source(data_dir).load(spark), COUNTY_KEYS, COUNTY_LABELS
    )
    return problems_df.withColumnsRenamed(
        {"n_cases": "n_case_rows", "n_deaths": "n_death_rows"}
    )


def panel_by_state(spark: SparkSession, path: str) -> StoredTable:
    """Return the table written by ``store_panel_by_state``.

    Use ``lookup(state=...)`` to read a single state.
    """
    return StoredTable(
        spark, path, hash_partition_expr(STATE, STATE_BUCKETS), sort_by=COUNTY_DAY_KEYS
    )


def store_panel_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the panel hash-partitioned by state for fast lookups; return control totals per state."""
    panel_table = panel_by_state(
        spark, output or new_scratch_path(spark, "panel-by-state")
    )
    panel_table.replace(
        build_panel_from_warehouse(spark, data_dir).drop(*COUNTY_LABELS)
    )
    return (
        panel_table.read()
        .groupBy(*STATE)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("county_fips_code").alias("n_counties"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *[F.sum(name).alias(f"sum_{name}") for name in MEASURES],
        )
    )


def upsert_reports_into_panel(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the warehouse panel, then upsert all reports in the given number of ``batches``."""
    reports_df = table(spark, data_dir, "county_reports").select(
        *COUNTY_DAY_KEYS, *REPORT_ORDER_COLUMNS, *MEASURES
    )
    tables = get_warehouse_source(data_dir).load(spark)
    deduped_tables = {
        name: panel.deduplicate_by_max_count(counts, COUNTY_KEYS)
        for name, counts in tables.items()
    }
    null_report_cols = {
        name: lit(None).cast(reports_df.schema[name].dataType)
        for name in REPORT_ORDER_COLUMNS
    }
    panel_table = StoredTable(
        spark, output or new_scratch_path(spark, "panel"), month_partition_expr()
    )
    panel_table.replace(
        panel.join_measures(deduped_tables, COUNTY_KEYS).withColumns(null_report_cols)
    )
    for batch_df in split_by_received_time(reports_df, batches):
        upsert_reports(panel_table, batch_df, COUNTY_KEYS)
    return panel_table.read().select(*COUNTY_DAY_KEYS, *MEASURES, "report_id")
