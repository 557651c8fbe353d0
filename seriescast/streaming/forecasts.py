"""Update forecasts incrementally and check incoming observations against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from seriescast.operators.forecast import outlook
from seriescast.operators.keys import join_null_safe
from seriescast.operators.models import DEFAULT_SPEC, ModelSpec
from seriescast.operators.predict import (
    INTERVAL_WIDTH,
    compare_with_interval,
    predict_interval,
)
from seriescast.operators.series import (
    FORECAST_DAYS,
    ColumnRoles,
    build_histories,
    get_observed_days,
)
from seriescast.sources.stored import StoredTable


def write_forecast_stream(
    stream_df: DataFrame,
    history_table: StoredTable,
    summary_table: StoredTable,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
) -> DataStreamWriter:
    """Upsert observations into ``history_table`` and refit the series affected by each batch.

    ``history_table`` must be partitioned by the series keys; a batch reads only the partitions it
    writes to.
    """

    def summarize(history: DataFrame) -> DataFrame:
        return outlook(build_histories(history, roles), roles, spec, periods)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upserted_df = history_table.upsert(
            get_observed_days(batch_df, roles), [*roles.keys, "date"]
        )
        changed_keys = upserted_df.select(*roles.keys).distinct()
        summary_table.upsert(
            summarize(
                history_table.read(
                    history_table.partitions_of(changed_keys), changed_keys
                )
            ),
            roles.keys,
        )

    history_table.create(get_observed_days(stream_df, roles).schema)
    summary_table.create(summarize(history_table.read()).schema)
    return stream_df.writeStream.foreachBatch(process_batch)


def compute_band_alerts(
    df: DataFrame, models: DataFrame, roles: ColumnRoles, width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Return each observed day with its prediction interval and an ``alert``: high, low or none."""
    joined_df = join_null_safe(
        get_observed_days(df, roles), models.select(*roles.keys, "model"), roles.keys
    )
    return compare_with_interval(
        predict_interval(joined_df, width), roles.target, "alert", "none"
    ).select(
        *roles.keys,
        "date",
        roles.target,
        col("yhat").isNotNull().alias("has_model"),
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "alert",
    )


def write_alerts_stream(
    stream_df: DataFrame,
    models: DataFrame,
    table: StoredTable,
    roles: ColumnRoles,
    width: float = INTERVAL_WIDTH,
) -> DataStreamWriter:
    """Upsert the output of ``compute_band_alerts`` into ``table``.

    Every batch reads ``models``, so materialize it first.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            compute_band_alerts(batch_df, models, roles, width), [*roles.keys, "date"]
        )

    table.create(compute_band_alerts(stream_df, models, roles, width).schema)
    return stream_df.writeStream.foreachBatch(process_batch)
