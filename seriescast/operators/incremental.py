"""Incremental forecast runs that reuse results stored by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from seriescast.operators.forecast import forecast_ahead, outlook
from seriescast.operators.keys import join_null_safe, anti_join
from seriescast.operators.models import DEFAULT_SPEC, ModelSpec, fit_chained_models
from seriescast.operators.series import FORECAST_DAYS, ColumnRoles
from seriescast.sources.stored import StoredTable
from seriescast.workspace import repartition_for_compute, temporary


def upsert_changed_summaries(
    table: StoredTable,
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Upsert summaries into ``table`` for series that are new or have changed.

    Each row stores a fingerprint of its history and the forecast settings, so only new dates,
    corrected values or changed settings trigger a refit. Returns the full table with this run's
    ``action`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    run_id = table.version() + 1
    current_df = series_df.withColumn(
        "fingerprint", xxhash64("points", lit(repr((spec, periods))))
    )
    existing_df = table.read() if table.version() else current_df.limit(0)
    fingerprints_df = existing_df.select(
        *roles.keys, col("fingerprint").alias("stored")
    )
    changed_df = (
        join_null_safe(current_df, fingerprints_df, roles.keys)
        .where(~col("fingerprint").eqNullSafe(col("stored")))
        .withColumn(
            "action", when(col("stored").isNull(), "inserted").otherwise("updated")
        )
    )
    summaries_df = outlook(
        repartition_for_compute(changed_df, *roles.keys),
        roles.per("fingerprint", "action"),
        spec,
        periods,
    )
    table.upsert(summaries_df.withColumn("run", lit(run_id)), roles.keys)
    action = when(col("run") == run_id, col("action")).otherwise("kept")
    return table.read().withColumn("action", action)


def forecast_missing_partitions(
    table: StoredTable,
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
    max_parts: int | None = None,
) -> bool:
    """Forecast the series missing from ``table``, one partition at a time.

    ``table`` must be partitioned by the series keys. Each partition is committed atomically, so
    calling this again resumes a run that was interrupted or limited by ``max_parts``. Returns
    whether every series is now stored.
    """
    if table.version():
        series_df = anti_join(series_df, table.read().where("horizon = 1"), roles.keys)
    partitioned_df = series_df.withColumn("part", expr(table.layout()))
    with temporary(partitioned_df, partition_by=["part"]) as pending_df:
        # If the input is empty, process one empty partition so the table is still created.
        partitions = sorted(table.partitions_of(pending_df)) or (
            [] if table.version() else [0]
        )
        for partition in partitions[:max_parts]:
            batch_df = repartition_for_compute(
                pending_df.where(col("part") == partition).drop("part"), *roles.keys
            )
            forecast_df = forecast_ahead(
                fit_chained_models(batch_df, roles, spec), periods
            )
            upsert_keys = [*roles.keys, "date"]
            table.upsert(
                forecast_df.select(*upsert_keys, "horizon", "model.n_obs", "yhat"),
                upsert_keys,
            )
    return partitions[:max_parts] == partitions
