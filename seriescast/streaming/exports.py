"""Build the panel incrementally from streaming JSON Lines exports of two measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    map_entries,
    map_from_entries,
    map_zip_with,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter

from seriescast.functions.dates import DATE_PREFIX, parse_header_date
from seriescast.functions.numeric import parse_count
from seriescast.operators.keys import all_not_null
from seriescast.sources.exports import parse_lines, deduplicate_fields


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the text files under ``path`` recursively, with one ``line`` row per input line."""
    return spark.readStream.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "line"
    )


def join_export_streams(
    streams: Mapping[str, DataFrame],
    entity_keys: Sequence[str],
    prefix: str = DATE_PREFIX,
    num_salts: int = 6,
) -> DataFrame:
    """Join two export streams into one row per record pair and date where either count is valid.

    Matching records may arrive arbitrarily far apart, so the join keeps every record in state. Each
    is stored as ``num_salts`` x ``num_salts`` maps, with dates assigned round-robin, instead of one
    row per date. This keeps the state small and spreads a skewed entity across up to that many
    tasks. ``num_salts`` determines the state keys, so it must not change across restarts.
    """
    (left_measure, left_df), (right_measure, right_df) = (
        (
            measure,
            _explode_salted_counts(
                stream, entity_keys, prefix, num_salts
            ).withColumnRenamed("counts", measure),
        )
        for measure, stream in streams.items()
    )
    zipped = map_zip_with(
        left_measure,
        right_measure,
        lambda _, a, b: struct(a.alias(left_measure), b.alias(right_measure)),
    )
    return (
        left_df.join(right_df, [*entity_keys, "coarse", "fine"])
        .select(*entity_keys, explode(zipped).alias("date", "counts"))
        .select(*entity_keys, "date", "counts.*")
    )


def write_panel_stream(panel: DataFrame, path: str) -> DataStreamWriter:
    """Append the stream to a Parquet table. The sink's metadata log ensures exactly-once output."""
    return panel.writeStream.format("parquet").option("path", path)


def _explode_salted_counts(
    lines: DataFrame, entity_keys: Sequence[str], prefix: str, num_salts: int
) -> DataFrame:
    def parse_cell(field: Column) -> Column:
        date = parse_header_date(field["key"], prefix)
        return struct(date.alias("date"), parse_count(field["value"]).alias("count"))

    def explode_by_salt(block_days: int) -> Column:
        matches_salt = (
            f"pmod(unix_date(cell.date) div {block_days}, {num_salts}) = turn"
        )
        buckets = f"transform(sequence(0, {num_salts - 1}), turn -> filter(cells, cell -> {matches_salt}))"
        return posexplode(expr(buckets))

    cells = transform(map_entries(deduplicate_fields()), parse_cell)
    # Salting in two stages scans each cell 2 x num_salts times instead of num_salts x num_salts.
    return (
        parse_lines(lines)
        .select(
            *[col("fields")[name].alias(name) for name in entity_keys],
            F.filter(cells, lambda cell: cell["count"].isNotNull()).alias("cells"),
        )
        .where(all_not_null(entity_keys))
        .select(*entity_keys, explode_by_salt(1).alias("coarse", "cells"))
        .select(
            *entity_keys, "coarse", explode_by_salt(num_salts).alias("fine", "cells")
        )
        .select(
            *entity_keys, "coarse", "fine", map_from_entries("cells").alias("counts")
        )
    )
