"""Build a panel and its daily increments from one wide table of cumulative counts per measure.

Tables are inner-joined on non-null entity keys, so an entity with duplicate rows yields their
Cartesian product. Its joined rows are differenced in order of date and then of each measure, nulls
first.

Nearly every entity has one row per table and is differenced within that row, without a window. The
few duplicate entities are found by counting keys and are processed per date, which distributes a
heavily skewed entity across all its dates. The key count runs eagerly; the rest is lazy. Unique and
duplicate entities are split only after their first shuffle, so each table is scanned once.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    getbit,
    inline,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from seriescast.functions.dates import date_array
from seriescast.functions.numeric import increment
from seriescast.operators.keys import all_not_null, union_with_label
from seriescast.operators.series import pack_series
from seriescast.operators.wide import WideCounts, align_to_common_dates, lag_counts
from seriescast.workspace import materialize_for_join, repartition_for_compute

MeasureTables = Mapping[str, WideCounts]

_DAYS_PER_BLOCK = 32
# Number of entities merged at a time, which bounds worker memory.
_ENTITIES_PER_SLICE = 256


def join_measures(tables: MeasureTables, entity: Sequence[str]) -> DataFrame:
    """Return one row per key match and common date, with all measures and the first table's labels."""
    tables = align_to_common_dates(tables)
    return _explode_daily_counts(_join_date_blocks(tables, entity), tables).drop(
        *map(_previous_column_name, tables)
    )


def daily_panel(tables: MeasureTables, entity: Sequence[str]) -> DataFrame:
    """Join the measures and add each one's daily increment as ``daily_<measure>``."""
    tables = _flag_duplicate_entities(align_to_common_dates(tables), entity)
    unique_df, duplicate_df = (
        _explode_daily_counts(df, tables)
        for df in _split_unique_and_duplicate(_join_date_blocks(tables, entity))
    )
    date_window = Window.partitionBy(*entity, "date").orderBy(*tables)
    full_date_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A date's first row follows the previous date's last row, which holds that date's maximum counts.
    previous_cols = {
        _previous_column_name(name): when(
            row_number().over(date_window) == 1,
            F.max(_previous_column_name(name)).over(full_date_window),
        ).otherwise(lag(name).over(date_window))
        for name in tables
    }
    panel_df = unique_df.unionByName(duplicate_df.withColumns(previous_cols))
    daily_cols = {
        f"daily_{name}": increment(col(name), col(_previous_column_name(name)))
        for name in tables
    }
    return panel_df.withColumns(daily_cols).drop(*previous_cols)


def compute_daily_totals(
    tables: MeasureTables, entity: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Sum the ``daily_panel`` increments per ``keys`` and date, without joining the measure tables.

    Each task sums its date blocks element-wise, so only those partial sums and the distinct
    blocks of duplicate entities are shuffled.
    """
    tables = _flag_duplicate_entities(_drop_labels(tables, entity), entity)
    is_duplicate = col("is_repeated")
    zero_cols = dict.fromkeys(tables, lit(0))
    detail_names = [name for name in (*entity, "counts") if name not in keys]
    duplicate_group_cols = [
        when(is_duplicate, col(name)).alias(name) for name in detail_names
    ]
    increment_template = (
        "sum(coalesce(bigint(get(counts, {0} + 1)) - get(counts, {0}), 0))"
    )
    block_sums = expr(
        f"array(null, {', '.join(map(increment_template.format, range(_DAYS_PER_BLOCK)))})"
    )
    increment_dfs, duplicate_dfs = [], {}
    for name, table in tables.items():
        summed_df = (
            _explode_date_blocks(table)
            .groupBy(*keys, "start", is_duplicate, *duplicate_group_cols)
            .agg(block_sums.alias("sums"))
        )
        trimmed_sums = F.slice("sums", 1, len(table.dates) - col("start") + 2)
        summed_df = summed_df.withColumn(
            "counts", coalesce("counts", trimmed_sums)
        ).drop("sums")
        unique_df, duplicate_dfs[name] = (
            _explode_daily_counts(df, {"counts": table})
            for df in _split_unique_and_duplicate(summed_df)
        )
        increment_dfs.append(unique_df.withColumns(zero_cols | {name: col("counts")}))
    increment_dfs.append(_sum_duplicate_increments(duplicate_dfs, entity))
    increment_dfs = [df.select(*keys, "date", *tables) for df in increment_dfs]
    return (
        functools.reduce(DataFrame.unionByName, increment_dfs)
        .groupBy(*keys, "date")
        .agg(*[F.sum(name).alias(name) for name in tables])
    )


def build_daily_series(tables: MeasureTables, entity: Sequence[str]) -> DataFrame:
    """Return ``compute_daily_totals`` per entity as packed series.

    Unique entities are shuffled only once, as arrays.
    """
    tables = _flag_duplicate_entities(_drop_labels(tables, entity), entity)
    increments = zip_with("counts", lag_counts("counts", lit(None)), increment)
    unique_dfs, duplicate_dfs = [], {}
    for name, table in tables.items():
        unique_df, duplicate_df = _split_unique_and_duplicate(
            _repartition_by_entity(table, entity)
        )
        unique_dfs.append(unique_df.select(*entity, "salt", increments.alias(name)))
        distinct_table = table.with_rows(duplicate_df.drop("salt")).distinct()
        duplicate_dfs[name] = _explode_daily_counts(
            _explode_date_blocks(distinct_table), {"counts": table}
        )
    points = arrays_zip(date_array(table.dates).alias("date"), *tables)
    series_df = _sort_merge_join(unique_dfs, [*entity, "salt"]).select(
        *entity, points.alias("points")
    )
    return series_df.unionByName(
        pack_series(_sum_duplicate_increments(duplicate_dfs, entity), entity)
    )


def deduplicate_by_max_count(table: WideCounts, entity: Sequence[str]) -> WideCounts:
    """Return one row per entity with non-null keys, keeping the maximum count per date."""
    flagged_table = _flag_duplicate_entities({"rows": table.select(*entity)}, entity)[
        "rows"
    ]
    unique_df, duplicate_df = (
        df.drop("salt")
        for df in _split_unique_and_duplicate(
            _repartition_by_entity(flagged_table, entity)
        )
    )
    deduplicated_df = (
        table.with_rows(duplicate_df.distinct())
        .cells()
        .groupBy(*entity, "date")
        .agg(F.max("counts").alias("counts"))
        .groupBy(*entity)
        .agg(
            sort_array(collect_list(struct("date", "counts")))["counts"].alias("counts")
        )
    )
    return table.with_rows(unique_df.unionByName(deduplicated_df))


def compute_updated_totals(
    tables: MeasureTables,
    updates_df: DataFrame,
    entity: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into the counts, then sum the increments per ``keys`` and date.

    ``updates_df`` has one row per entity and date. Duplicate entities start from their maximum
    counts. Stored counts and updates are merged and differenced within each entity's row and summed
    in date blocks, so only the sums are exploded to one row per date.
    """
    tables = align_to_common_dates(tables)
    deduplicated_dfs = [
        deduplicate_by_max_count(table, entity).rows.withColumnRenamed("counts", name)
        for name, table in tables.items()
    ]
    point = struct("date", *[col(name).cast("bigint").alias(name) for name in tables])
    packed_updates_df = (
        repartition_for_compute(updates_df, *entity)
        .groupBy(*entity)
        .agg(collect_list(point).alias("points"))
    )
    merged_df = _sort_merge_join(deduplicated_dfs, entity).join(
        packed_updates_df.hint("merge"), list(entity), "full"
    )
    count_cols = [col(name).cast("array<bigint>") for name in tables]
    block_metadata_cols = [
        lit(None).cast("bigint").alias(name) for name in ("start", "present")
    ]
    calendar = np.array(next(iter(tables.values())).dates, "datetime64[D]").astype(
        np.int64
    )
    blocks_df = merged_df.select(*keys, *count_cols, "points").mapInArrow(
        functools.partial(
            _compute_increment_blocks, calendar, list(keys), list(tables)
        ),
        merged_df.select(*keys, *block_metadata_cols, *count_cols).schema,
    )
    day_offsets = range(_DAYS_PER_BLOCK)
    block_sums = [
        expr(
            f"array({', '.join(f'sum(get(`{name}`, {offset}))' for offset in day_offsets)})"
        ).alias(name)
        for name in tables
    ]
    date = date_from_unix_date((col("start") + col("place")).cast("int")).alias("date")
    return (
        blocks_df.groupBy(*keys, "start")
        .agg(bit_or("present").alias("present"), *block_sums)
        .select("*", posexplode(arrays_zip(*tables)).alias("place", "day"))
        .where(getbit("present", "place") == 1)
        .select(*keys, date, "day.*")
    )


def _compute_increment_blocks(
    calendar: np.ndarray,
    keys: list[str],
    measures: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Upsert each row's ``points`` into its counts on the ``calendar`` dates and yield the increments.

    Each output row is a block of days from ``start``; ``present`` is a bitmask of the days with counts.
    """
    slice_size = _ENTITIES_PER_SLICE
    for rows in (
        batch[start : start + slice_size]
        for batch in batches
        for start in range(0, len(batch), slice_size)
    ):
        updates = rows["points"].flatten()
        stored_row_ids = np.flatnonzero(rows[measures[0]].is_valid())
        n_updates = pc.list_value_length(rows["points"]).fill_null(0).to_numpy()
        row_ids = np.r_[
            stored_row_ids.repeat(len(calendar)), np.arange(len(rows)).repeat(n_updates)
        ]
        days = np.r_[
            np.tile(calendar, len(stored_row_ids)),
            updates.field("date").cast(pa.int32()).to_numpy(),
        ]
        if not len(days):
            continue
        sort_keys = (row_ids << 32) + days
        order = np.argsort(sort_keys, kind="stable")
        latest_indices = order[np.r_[np.diff(sort_keys[order]) != 0, True]]
        row_ids, (block_ids, day_offsets) = row_ids[latest_indices], np.divmod(
            days[latest_indices], _DAYS_PER_BLOCK
        )
        is_entity_start = np.r_[True, np.diff(row_ids) != 0]
        previous_indices = pa.array(np.roll(latest_indices, 1), mask=is_entity_start)
        is_block_start = is_entity_start | np.r_[True, np.diff(block_ids) != 0]
        block_starts, output_indices = (
            np.flatnonzero(is_block_start),
            (np.cumsum(is_block_start) - 1) * _DAYS_PER_BLOCK + day_offsets,
        )
        list_offsets = np.arange(len(block_starts) + 1) * _DAYS_PER_BLOCK
        result = {key: rows[key].take(row_ids[block_starts]) for key in keys}
        result["start"] = block_ids[block_starts] * _DAYS_PER_BLOCK
        result["present"] = np.add.reduceat(1 << day_offsets, block_starts)
        for name in measures:
            counts = pa.concat_arrays([rows[name].flatten(), updates.field(name)])
            diffs = pc.subtract_checked(
                counts.take(latest_indices), counts.take(previous_indices)
            )
            increments = np.zeros(list_offsets[-1], np.int64)
            increments[output_indices] = diffs.fill_null(0).to_numpy()
            result[name] = pa.ListArray.from_arrays(list_offsets, increments)
        yield pa.record_batch(result)


def count_rows_per_entity(
    tables: Mapping[str, DataFrame], entity: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each entity's rows per table as ``n_<measure>``, along with any ``extra_aggs``."""
    counts = [count_if(col("measure") == name).alias(f"n_{name}") for name in tables]
    return (
        union_with_label(tables, "measure").groupBy(*entity).agg(*counts, *extra_aggs)
    )


def find_join_problems(
    tables: MeasureTables, entity: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return the ``problem`` of each entity that ``join_measures`` would drop, duplicate or mislabel."""
    label_dfs = {
        name: table.rows.select(*entity, *labels) for name, table in tables.items()
    }
    label_struct = struct(*labels)
    counts = {name: col(f"n_{name}") for name in tables}
    n_pairs = when(all_not_null(entity), math.prod(counts.values())).otherwise(0)
    problem = when(~all_not_null(entity), "null_key")
    for name, count in counts.items():
        problem = problem.when(count == sum(counts.values()), f"{name}_only")
    problem = (
        problem.when(n_pairs == 0, "incomplete")
        .when(n_pairs > 1, "repeated")
        .when(col("labels_differ"), "labels_differ")
    )
    return (
        count_rows_per_entity(
            label_dfs,
            entity,
            (F.min(label_struct) != F.max(label_struct)).alias("labels_differ"),
        )
        .select(
            *entity,
            problem.alias("problem"),
            *counts.values(),
            n_pairs.alias("n_pairs"),
        )
        .where(col("problem").isNotNull())
    )


def _previous_column_name(measure: str) -> str:
    return f"previous_{measure}"


def _drop_labels(tables: MeasureTables, entity: Sequence[str]) -> MeasureTables:
    return {
        name: table.select(*entity)
        for name, table in align_to_common_dates(tables).items()
    }


def _flag_duplicate_entities(
    tables: MeasureTables, entity: Sequence[str]
) -> MeasureTables:
    """Add ``is_repeated``: whether the entity has multiple join matches, or null if it has none.

    Counting the matches reads only the key columns.
    """
    valid_dfs = {
        name: table.rows.where(all_not_null(entity)) for name, table in tables.items()
    }
    counts_df = count_rows_per_entity(
        {name: df.select(*entity) for name, df in valid_dfs.items()}, entity
    )
    n_pairs = math.prod(least(col(f"n_{name}"), lit(2)) for name in tables)
    irregular_keys_df = materialize_for_join(
        counts_df.where(n_pairs != 1).select(*entity, n_pairs.alias("n_pairs"))
    )
    is_duplicate = when(col("n_pairs").isNull(), False).when(col("n_pairs") > 1, True)
    flagged_tables = {}
    for name, df in valid_dfs.items():
        flagged_df = df.join(irregular_keys_df, list(entity), "left").withColumn(
            "is_repeated", is_duplicate
        )
        flagged_tables[name] = tables[name].with_rows(flagged_df.drop("n_pairs"))
    return flagged_tables


def _split_unique_and_duplicate(df: DataFrame) -> list[DataFrame]:
    """Split rows into entities with exactly one join match and entities with several."""
    # A filter would be pushed down below the shuffle, so each branch would need its own scan.
    filter_arrays = [
        when(col("is_repeated") == flag, F.array(lit(0))) for flag in (False, True)
    ]
    return [
        df.withColumn("kept", explode(array)).drop("kept", "is_repeated")
        for array in filter_arrays
    ]


def _repartition_by_entity(table: WideCounts, entity: Sequence[str]) -> DataFrame:
    """Repartition flagged rows by entity, salting duplicate entities with the input partition ID."""
    salt = when(col("is_repeated"), spark_partition_id()).otherwise(0)
    matched_df = table.rows.where(col("is_repeated").isNotNull())
    return repartition_for_compute(matched_df.withColumn("salt", salt), *entity, "salt")


def _explode_date_blocks(table: WideCounts) -> DataFrame:
    """Explode each row into date blocks from ``start``; a block's ``counts`` begin one date earlier."""
    block_starts = sequence(lit(1), lit(max(len(table.dates), 1)), lit(_DAYS_PER_BLOCK))
    return (
        table.rows.withColumn("counts", array_prepend("counts", lit(None)))
        .withColumn("start", explode(block_starts))
        .withColumn("counts", F.slice("counts", col("start"), _DAYS_PER_BLOCK + 1))
    )


def _join_date_blocks(tables: MeasureTables, entity: Sequence[str]) -> DataFrame:
    """Join the tables on entity and date block, keeping the first table's labels.

    This shuffles little more data than joining whole rows, but distributes the join output of a
    heavily duplicated entity across many tasks.
    """
    _, *other_measures = tables
    tables = {
        **tables,
        **{name: tables[name].select(*entity) for name in other_measures},
    }
    block_dfs = [
        _explode_date_blocks(table).withColumnRenamed("counts", name)
        for name, table in tables.items()
    ]
    return _sort_merge_join(block_dfs, [*entity, "start"])


def _sort_merge_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    # Spark's size estimates ignore array lengths, so neither side is safe to broadcast.
    return functools.reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys)), dfs
    )


def _explode_daily_counts(blocks_df: DataFrame, tables: MeasureTables) -> DataFrame:
    """Explode blocks to one row per date, with each table's current and previous count."""
    dates = date_array(next(iter(tables.values())).dates)
    arrays = {"date": F.slice(dates, col("start"), _DAYS_PER_BLOCK)}
    arrays |= {name: F.slice(name, 2, _DAYS_PER_BLOCK) for name in tables}
    arrays |= {
        _previous_column_name(name): F.slice(name, 1, size(name) - 1) for name in tables
    }
    exploded_cols = inline(arrays_zip(*arrays.values())).alias(*arrays)
    return blocks_df.select(*blocks_df.drop("start", *tables).columns, exploded_cols)


def _sum_duplicate_increments(
    measure_dfs: Mapping[str, DataFrame], entity: Sequence[str]
) -> DataFrame:
    """Sum the increments of all joined rows of each duplicate entity, per date.

    The sorted rows make one ascending pass over a measure's distinct counts for each combination of
    the preceding measures. Without nulls the differences telescope, from the previous date's maximum
    count to this date's. A null sorts first and breaks the telescoping sum, so each pass then
    contributes separately.
    """
    distinct_counts_df = (
        union_with_label(measure_dfs, "measure")
        .repartition(*entity, "date")
        .groupBy(*entity, "date", "measure", "counts")
        .agg(F.max(_previous_column_name("counts")).alias("previous"))
    )
    totals, n_passes = [], lit(1)
    for name in measure_dfs:
        is_measure = col("measure") == name
        count = when(is_measure, col("counts"))
        previous = when(is_measure, col("previous"))
        count_range = increment(F.max(count), F.min(count))
        first_increment = increment(F.min(count), F.max(previous))
        has_null = F.count(count) < count_if(is_measure)
        totals.append(
            when(has_null, n_passes * count_range)
            .otherwise(first_increment + count_range)
            .alias(name)
        )
        n_passes = n_passes * count_if(is_measure)
    return distinct_counts_df.groupBy(*entity, "date").agg(*totals)
