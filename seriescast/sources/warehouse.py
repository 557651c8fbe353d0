"""Load tables by name through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from seriescast.functions.dates import DATE_PREFIX
from seriescast.functions.payloads import strip_line_breaks, to_base64
from seriescast.operators.wide import WideCounts, from_date_columns
from seriescast.sources.files import read_text_files

# Sentinel format that resolves the table name through the session catalog.
CATALOG_FORMAT = "catalog"

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "xml")


@dataclass(frozen=True)
class Query:
    """A SQL query used in place of a table name."""

    text: str


def load_table(
    spark: SparkSession,
    name: str | Query,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load ``name``: a path for file formats, or a table name for connectors and the catalog.

    A ``Query`` is pushed down to connectors, and runs as Spark SQL for files and the catalog.
    """
    reader = spark.read.options(**(options or {}))
    if isinstance(name, Query):
        if source_format in (CATALOG_FORMAT, *_FILE_FORMATS):
            return spark.sql(name.text)
        return reader.format(source_format).option("query", name.text).load()
    if source_format == CATALOG_FORMAT:
        return reader.table(name)
    if source_format == "jdbc":
        return reader.format(source_format).option("dbtable", name).load()
    return reader.format(source_format).load(name)


def read_base64_option(spark: SparkSession, path: str) -> str:
    """Read one config file as single-line base64, the format connectors expect for key files."""
    encoded = to_base64(strip_line_breaks(col("content")))
    rows = read_text_files(spark, path).select(encoded).take(2)
    if len(rows) != 1:
        raise ValueError(f"Expected exactly one file with content at {path}")
    return rows[0][0]


@dataclass(frozen=True)
class WarehouseSource:
    """Maps each measure to a wide table or query with one cumulative count column per day."""

    tables: Mapping[str, str | Query]
    source_format: str = "parquet"
    options: Mapping[str, str] | None = None
    prefix: str = DATE_PREFIX

    def load(
        self, spark: SparkSession, predicate: Column | None = None
    ) -> dict[str, WideCounts]:
        """Load the counts for each measure, optionally filtered by ``predicate``."""
        counts = {}
        for measure, name in self.tables.items():
            df = load_table(spark, name, self.source_format, self.options)
            counts[measure] = from_date_columns(df, self.prefix).where(predicate)
        return counts
