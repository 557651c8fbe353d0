"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from seriescast.workspace import new_scratch_path, write_and_reload

DOC_KEY = ("doc", "variant")

_MAX_DOC_ID = 2**63 - 1
_ROW_BITS = 33


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, label))


def doc_key_columns() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns, which distinguish rows that share a ``doc_id``.

    They sort documents by id, nulls last, with ties broken by a hash of the text.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    ]


def row_order_id(df: DataFrame) -> Column:
    """Return an id that increases with the sort order of ``df``, even after a Parquet round trip.

    Spark reads large files first, so a stored table's order must be recovered from its file names.
    """
    try:
        file_name = df["_metadata.file_name"]
        row_index = df["_metadata.row_index"]
    except AnalysisException:
        return monotonically_increasing_id()
    partition_id = regexp_extract(file_name, r"^part-(\d{1,9})", 1).try_cast("bigint")
    return shiftleft(coalesce(partition_id, lit(0)), _ROW_BITS) + row_index


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` like ``DataFrame.join``, but using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Each task prunes its other rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` in each ``within`` group.

    Rows are range-partitioned and only the partition totals are combined in a single task, so
    groups can be of any size. The partitions are materialized because Spark could sample different
    range boundaries on recomputation.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    rows_df = materialize(partitioned_df, "ranges").withColumns(
        {"_amount": amount, "_is_row": lit(True)}
    )
    keys = [*within, "_range"]
    totals_df = rows_df.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    offsets_df = totals_df.select(
        *keys, window_prefix_sum("_total", ["_range"], within).alias("_amount")
    )
    # Start each range with an offset row holding the total of the preceding ranges to avoid a join.
    prefix_sum = window_prefix_sum(
        "_amount", [asc_nulls_first("_is_row"), *order_by], keys
    )
    summed_df = rows_df.unionByName(offsets_df, allowMissingColumns=True).withColumn(
        output_col, prefix_sum
    )
    return summed_df.where("_is_row").drop("_range", "_amount", "_is_row")


def window_prefix_sum(
    amount: Column | str, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> Column:
    """Return the window expression equivalent of ``with_prefix_sum``, for small groups only."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(window), lit(0))
