"""Run any pandas model once per series."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriescast.operators.series import FORECAST_DAYS, ColumnRoles, deduplicate_days
from seriescast.workspace import repartition_for_compute

SMOOTHING_SCHEMA = "date date, level double, slope double, forecast_mean double"
_STATUS_SCHEMA = "n_obs bigint, status string, error string"


def apply_per_series(
    df: DataFrame,
    roles: ColumnRoles,
    model: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``model`` to each series' daily rows, sorted by date and excluding rows with nulls.

    The result has the key columns, ``n_obs``, ``status`` and ``error``, followed by the columns of
    the DDL ``schema``. If the model raises or its output does not match the schema, that series gets
    one row with status ``failed`` and the other series are unaffected.
    """
    daily_df = deduplicate_days(df, roles.keys, roles.measures)
    keys = list(roles.keys)
    measures = list(roles.measures)
    model_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [
            *daily_df.select(keys).schema,
            *StructType.fromDDL(_STATUS_SCHEMA),
            *model_schema,
        ]
    )
    model_arrow_schema = to_arrow_schema(model_schema)
    output_arrow_schema = to_arrow_schema(output_schema)

    def apply_model(group: pa.Table) -> pa.Table:
        history = group.select(["date", *measures]).drop_null().sort_by("date")
        series_fields = {
            **group.select(keys).slice(0, 1).to_pylist()[0],
            "n_obs": len(history),
        }
        try:
            model_output = pa.Table.from_pandas(
                model(history.to_pandas()), model_arrow_schema
            )
            results = [{**row, "status": "ok"} for row in model_output.to_pylist()]
        except Exception as error:
            results = [{"status": "failed", "error": repr(error)}]
        return pa.Table.from_pylist(
            [series_fields | row for row in results], output_arrow_schema
        )

    return (
        repartition_for_compute(daily_df, *keys)
        .groupBy(*keys)
        .applyInArrow(apply_model, output_schema)
    )


def double_smoothing(
    history: pd.DataFrame,
    target: str,
    level_weight: float = 0.2,
    slope_weight: float = 0.05,
    periods: int = FORECAST_DAYS,
) -> pd.DataFrame:
    """Apply Holt's double exponential smoothing, one step per row, returning ``SMOOTHING_SCHEMA``."""
    if len(history) < 2:
        raise ValueError("Smoothing needs at least two dates")
    level, *remaining_values = history[target].astype(float).tolist()
    slope = 0.0
    for value in remaining_values:
        prev_level = level
        level = level_weight * value + (1 - level_weight) * (level + slope)
        slope = slope_weight * (level - prev_level) + (1 - slope_weight) * slope
    result = {
        "date": history["date"].iloc[-1],
        "level": level,
        "slope": slope,
        "forecast_mean": level + slope * (periods + 1) / 2,
    }
    return pd.DataFrame([result])
