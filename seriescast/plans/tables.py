"""Input tables for the jobs, and the roles of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators.reports import get_latest_reports
from seriescast.operators.series import (
    ColumnRoles,
    deduplicate_days,
    build_histories,
    pack_series,
)
from seriescast.sources.exports import ExportSource, write_lines
from seriescast.sources.warehouse import WarehouseSource, load_table
from seriescast.workspace import new_scratch_path

STATE = ("state",)
# The FIPS code alone is not unique: many states report unassigned counts under the same code.
COUNTY_KEYS = ("state", "county_fips_code")
COUNTY_LABELS = ("county_name", "state_fips_code")
DISTRICT_KEYS = ("district_id",)

MEASURES = ("cases", "deaths")
WIDE_TABLES = {"cases": "cases_wide", "deaths": "deaths_wide"}
LINE_TABLES = {"cases": "case_lines", "deaths": "death_lines"}

STATE_DEATHS_ROLES = ColumnRoles(STATE, "deaths", ("cases",))
COUNTY_DEATHS_ROLES = ColumnRoles(COUNTY_KEYS, "deaths", ("cases",))
DEATHS_ONLY_ROLES = ColumnRoles(DISTRICT_KEYS, "deaths")
DEATHS_FROM_CASES_ROLES = ColumnRoles(DISTRICT_KEYS, "deaths", ("cases",))
DEATHS_FROM_ALL_ROLES = ColumnRoles(
    DISTRICT_KEYS,
    "deaths",
    ("cases", "temperature", "humidity", "vaccine_pct", "restrictions"),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, table_path(data_dir, name))


def get_warehouse_source(data_dir: str) -> WarehouseSource:
    """Return a source for the current wide tables of cumulative cases and deaths."""
    return WarehouseSource(
        {measure: table_path(data_dir, WIDE_TABLES[measure]) for measure in MEASURES}
    )


def load_export_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the archived lines of each measure's JSON-lines export."""
    return {
        measure: table(spark, data_dir, name) for measure, name in LINE_TABLES.items()
    }


def restore_exports(spark: SparkSession, data_dir: str) -> ExportSource:
    """Recreate the JSON-lines export files from the archived lines, and return a source for them."""
    export_dir = new_scratch_path(spark, "exports")
    paths = {measure: f"{export_dir}/{measure}" for measure in MEASURES}
    for measure, lines in load_export_lines(spark, data_dir).items():
        write_lines(lines, paths[measure])
    return ExportSource(paths, (*COUNTY_KEYS, *COUNTY_LABELS))


def load_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest report for each county and date."""
    return get_latest_reports(table(spark, data_dir, "county_reports"), COUNTY_KEYS)


def load_district_histories(
    spark: SparkSession, data_dir: str, roles: ColumnRoles
) -> DataFrame:
    """Load a packed series for each district that can be fitted, excluding days with null measures."""
    return build_histories(table(spark, data_dir, "district_days"), roles)


def load_district_series(
    spark: SparkSession, data_dir: str, measures: tuple[str, ...]
) -> DataFrame:
    """Load a packed series for every district, including days with null measures."""
    daily_df = deduplicate_days(
        table(spark, data_dir, "district_days"), DISTRICT_KEYS, measures
    )
    return pack_series(daily_df, DISTRICT_KEYS)
