"""Process reports of cumulative counts, including late arrivals, duplicates and corrections.

A report has a ``report_id``, a ``received_at`` time, entity keys, a ``date`` and its counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    width_bucket,
    xxhash64,
)

from seriescast.functions.numeric import increment
from seriescast.operators.keys import all_not_null, prefilter_by_broadcast
from seriescast.sources.stored import StoredTable
from seriescast.workspace import repartition_for_sort, temporary

# The latest report is the one that sorts last by these columns.
REPORT_ORDER_COLUMNS = ("received_at", "report_id")

# 2^14 buckets give a standard error of 0.8% in about 8 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_latest_reports(reports_df: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Return the latest report per entity and date, ignoring reports with a null key or date.

    Map-side partial aggregation removes duplicates before the shuffle.
    Applying this to a previous result plus new reports equals applying it to all reports.
    """
    group_keys = [*entity, "date"]
    value_cols = [
        name
        for name in reports_df.columns
        if name not in (*group_keys, *REPORT_ORDER_COLUMNS)
    ]
    return (
        reports_df.where(all_not_null(group_keys))
        .groupBy(*group_keys)
        .agg(F.max(struct(*REPORT_ORDER_COLUMNS, *value_cols)).alias("winner"))
        .select(*group_keys, "winner.*")
    )


def with_increments(
    totals_df: DataFrame, entity: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``daily_<measure>``, the change since the entity's previous row, regardless of date gaps.

    ``totals_df`` must have one row per entity and date, which bounds each window by the number of dates.
    """
    date_window = Window.partitionBy(*entity).orderBy("date")
    return totals_df.withColumns(
        {
            f"daily_{name}": increment(col(name), lag(name).over(date_window))
            for name in measures
        }
    )


def split_by_received_time(reports_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the reports into ``n_batches`` that cover equal-width ranges of ``received_at`` dates."""
    received_day = unix_date(to_date("received_at"))
    first_day, last_day = reports_df.agg(
        F.min(received_day), F.max(received_day)
    ).first()
    if first_day is None:
        return []
    bucket = width_bucket(received_day, lit(first_day), lit(last_day + 1), n_batches)
    return [
        reports_df.where(bucket == batch_id) for batch_id in range(1, n_batches + 1)
    ]


def upsert_reports(
    table: StoredTable, reports_df: DataFrame, entity: Sequence[str]
) -> None:
    """Upsert the latest report per entity and date into ``table``; the order of calls does not matter.

    Any report replaces a stored row without report metadata, such as one loaded from a wide table.
    """
    table.upsert(
        get_latest_reports(reports_df, entity), [*entity, "date"], REPORT_ORDER_COLUMNS
    )


def upsert_increments(
    table: StoredTable,
    reports_df: DataFrame,
    entity: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Like ``upsert_reports``, for a table of increments whose partition values increase with date.

    A report affects the increments of its own date and of the entity's next date. Returns those
    rows even if they are unchanged, so that repeating the upsert returns the same result.
    """
    with temporary(get_latest_reports(reports_df, entity)) as updates_df:
        table.create(with_increments(updates_df, entity, measures).schema)
        affected_df = _recompute_affected_rows(
            _build_merge_candidates(table, updates_df, list(entity)), entity, measures
        )
        return table.upsert(affected_df, [*entity, "date"], rebalance=False)


def _recompute_affected_rows(
    candidates_df: DataFrame, entity: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Recompute affected increments, using one sort to find each date's latest row and its predecessor."""
    value_cols = candidates_df.drop(
        *entity, "date", *REPORT_ORDER_COLUMNS, "is_new"
    ).columns
    date_window = Window.partitionBy(*entity).orderBy("date")
    report_window = Window.partitionBy(*entity).orderBy(
        "date", *REPORT_ORDER_COLUMNS, *value_cols
    )
    running_window = report_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    date = col("date")
    flag_cols = {
        "is_new": date.eqNullSafe(
            F.max(when(col("is_new"), date)).over(running_window)
        ),
        "is_winner": ~date.eqNullSafe(lead(date).over(report_window)),
    }
    latest_df = candidates_df.withColumns(flag_cols).where("is_winner")
    return (
        with_increments(latest_df, entity, measures)
        .withColumn("is_new", col("is_new") | lag("is_new").over(date_window))
        .where("is_new")
        .drop(*flag_cols)
    )


def _build_merge_candidates(
    table: StoredTable, updates_df: DataFrame, entity: list[str]
) -> DataFrame:
    """Union ``updates_df`` with its entities' stored rows and repartition by entity.

    The stored rows reach back past each entity's first updated date. Superseded rows are dropped
    by the later deduplication, so no shuffle is needed to exclude them here.
    Old partitions are read only if some entity has no earlier row in the recent ones.
    """
    first_updates_df = updates_df.groupBy(*entity).agg(F.min("date").alias("since"))
    stored_partitions = table.partitions()
    first_updated_partition = min(table.partitions_of(updates_df), default=math.inf)
    old_partitions = sorted(
        partition
        for partition in stored_partitions
        if partition < first_updated_partition
    )[:-1]
    stored_df = table.read_unsettled(stored_partitions.difference(old_partitions))
    n_rows = updates_df.count() + stored_df.count()
    stored_df = prefilter_by_broadcast(stored_df, first_updates_df.select(entity))
    if old_partitions:
        recent_df = table.read(
            stored_partitions.difference(old_partitions),
            first_updates_df.select(entity),
        )
        recent_starts_df = recent_df.groupBy(*entity).agg(F.min("date").alias("start"))
        no_predecessor_df = first_updates_df.join(
            recent_starts_df, entity, "left"
        ).where("start IS NULL OR start >= since")
        if not no_predecessor_df.isEmpty():
            lookback_df = table.read(old_partitions, no_predecessor_df.select(entity))
            last_row = max_by(struct(*lookback_df.drop(*entity).columns), "date").alias(
                "last"
            )
            stored_df = stored_df.unionByName(
                lookback_df.groupBy(*entity).agg(last_row).select(*entity, "last.*")
            )
    stored_df = stored_df.select(*updates_df.columns, lit(False).alias("is_new"))
    return repartition_for_sort(
        stored_df.union(updates_df.withColumn("is_new", lit(True))), n_rows, *entity
    )


def sum_increments(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``n_entities`` and the sum of each measure's increments per ``keys`` and date."""
    return daily_df.groupBy(*keys, "date").agg(
        F.count("*").alias("n_entities"),
        *[F.sum(f"daily_{name}").alias(name) for name in measures],
    )


def audit_totals(
    totals_df: DataFrame, entity: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Report missing days, nulls, decreases and growth the increments miss, per entity and measure."""

    def build_audit_metrics(name: str) -> Column:
        count = col(name)
        daily_increment = col(f"daily_{name}")
        observed_date = when(count.isNotNull(), col("date"))
        growth = max_by(count, observed_date) - min_by(count, observed_date)
        return struct(
            lit(name).alias("measure"),
            F.count("*").alias("n_dates"),
            (datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias(
                "n_skipped"
            ),
            count_if(count.isNull()).alias("n_null"),
            count_if(daily_increment < 0).alias("n_falls"),
            (-F.min(daily_increment)).alias("largest_fall"),
            (growth - F.sum(daily_increment)).alias("lost"),
        )

    return (
        with_increments(totals_df, entity, measures)
        .groupBy(*entity)
        .agg(array(*map(build_audit_metrics, measures)).alias("findings"))
        .select(*entity, inline("findings"))
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, min and max of ``value_col`` and its named approximate quantiles per group."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("largest"),
        *[estimates[position].alias(name) for position, name in enumerate(quantiles)],
    )


def approx_weekly_distinct_counts(
    reports_df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each named column group, per week received and overall.

    The overall row merges the weekly HyperLogLog sketches instead of rescanning the reports.
    """

    def build_sketch(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so each column's null indicator is hashed too.
        return hll_sketch_agg(
            xxhash64(*columns, *map(isnull, columns)), _HLL_LG_CONFIG_K
        )

    weekly_df = reports_df.groupBy(
        trunc(to_date("received_at"), "week").alias("week")
    ).agg(
        F.count("*").alias("n_rows"),
        *[build_sketch(group).alias(name) for name, group in column_groups.items()],
    )
    overall_df = weekly_df.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in column_groups],
    )
    count_cols = [
        "n_rows",
        *[hll_sketch_estimate(name).alias(name) for name in column_groups],
    ]
    return weekly_df.select(
        col("week").cast("string").alias("period"), *count_cols
    ).unionByName(overall_df.select(lit("all").alias("period"), *count_cols))
