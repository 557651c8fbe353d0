"""Ingest the raw exports and validate the sources before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from seriescast.functions.payloads import strip_line_breaks, to_base64
from seriescast.operators.keys import count_keys, union_with_label
from seriescast.operators.panel import join_measures, deduplicate_by_max_count
from seriescast.operators.wide import to_date_columns
from seriescast.plans.tables import (
    COUNTY_KEYS,
    COUNTY_LABELS,
    MEASURES,
    STATE,
    WIDE_TABLES,
    load_export_lines,
    restore_exports,
    table,
    get_warehouse_source,
)
from seriescast.sources import exports
from seriescast.sources.files import read_text_files, write_files
from seriescast.workspace import new_scratch_path, write_and_reload


def scan_wide_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both exports into the wide warehouse schema, with one integer column per date."""
    counts_by_measure = restore_exports(spark, data_dir).load(spark)
    return union_with_label(
        {
            measure: to_date_columns(counts)
            for measure, counts in counts_by_measure.items()
        },
        "measure",
    )


def load_counts_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both exports into one typed long-format table, quarantining malformed lines.

    Under ``output``, the table is written to ``counts`` and the malformed lines to ``quarantine``.
    """
    output = output or new_scratch_path(spark, "long-counts")
    source = restore_exports(spark, data_dir)
    long_dfs, quarantine_dfs = {}, {}
    for measure, path in source.paths.items():
        lines_df = exports.read_lines(spark, path)
        counts, quarantine_dfs[measure] = exports.parse_export(lines_df, source.ids)
        long_dfs[measure] = counts.cells().drop("previous")
    union_with_label(quarantine_dfs, "measure").write.parquet(f"{output}/quarantine")
    return write_and_reload(union_with_label(long_dfs, "measure"), f"{output}/counts")


def unpivot_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both wide tables to the long format of ``load_counts_long``, one row per cell."""
    long_dfs = {
        measure: counts.select(*COUNTY_KEYS, *COUNTY_LABELS).cells().drop("previous")
        for measure, counts in get_warehouse_source(data_dir).load(spark).items()
    }
    return union_with_label(long_dfs, "measure")


def validate_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export line for parse errors, missing keys and duplicates, and count its cells."""
    lines_df = union_with_label(load_export_lines(spark, data_dir), "measure")
    return exports.validate_lines(lines_df, COUNTY_KEYS, COUNTY_LABELS)


def header_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date headers in the exports, including date-like field names that fail to parse."""
    header_stats = exports.summarize_headers(
        union_with_label(load_export_lines(spark, data_dir), "measure")
    )
    return header_stats.withColumn("in_both", col("n_measures") == len(MEASURES)).drop(
        "n_measures"
    )


def compare_files_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counts that have been revised in the warehouse since they were exported."""
    warehouse_counts = get_warehouse_source(data_dir).load(spark)
    joined_dfs = {}
    for measure, lines_df in load_export_lines(spark, data_dir).items():
        export_counts = exports.parse_counts(lines_df, COUNTY_KEYS)
        counts_by_source = {
            "file_count": export_counts,
            "warehouse_count": warehouse_counts[measure],
        }
        joined_dfs[measure] = join_measures(
            {
                name: deduplicate_by_max_count(counts, COUNTY_KEYS)
                for name, counts in counts_by_source.items()
            },
            COUNTY_KEYS,
        )
    file_count = col("file_count").cast("bigint")
    warehouse_count = col("warehouse_count")
    return (
        union_with_label(joined_dfs, "measure")
        .where(~file_count.eqNullSafe(warehouse_count))
        .withColumns(
            {"file_count": file_count, "revision": warehouse_count - file_count}
        )
    )


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct states, FIPS codes and counties in each source, to size a run."""
    key_groups = {
        "n_states": STATE,
        "n_codes": ["county_fips_code"],
        "n_counties": COUNTY_KEYS,
    }
    source_tables = [*WIDE_TABLES.values(), "county_reports"]
    key_counts = {
        name: count_keys(table(spark, data_dir, name), key_groups)
        for name in source_tables
    }
    return union_with_label(key_counts, "source")


def read_connector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each config file as a single line and Base64-encode it for use as a connection option."""
    staging_dir = new_scratch_path(spark, "connector-files")
    non_empty_df = table(spark, data_dir, "connector_files").where(col("body") != "")
    file_name = col("file_id").cast("string").alias("file_name")
    write_files(
        non_empty_df.select(file_name, col("body").alias("content")), staging_dir
    )
    content = col("content")
    return (
        read_text_files(spark, staging_dir)
        .withColumn("content", strip_line_breaks(content))
        .select(
            col("file_name").cast("bigint").alias("file_id"),
            content,
            octet_length(content).cast("bigint").alias("n_bytes"),
            to_base64(content).alias("content_base64"),
        )
    )
