"""Build the data for each series' forecast chart and error chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
)

from seriescast.operators.backtest import compute_error_curve
from seriescast.operators.forecast import build_prediction_frame
from seriescast.operators.keys import join_null_safe
from seriescast.operators.predict import INTERVAL_WIDTH, predict_interval
from seriescast.operators.series import FORECAST_DAYS, ColumnRoles


def forecast_chart(
    fitted: DataFrame,
    summaries: DataFrame,
    roles: ColumnRoles,
    periods: int = FORECAST_DAYS,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Return the observed target, forecast, prediction interval and labels per series and day."""
    title = concat_ws("\n", _series_name(roles), "sentence")
    titled_df = join_null_safe(
        fitted, summaries.select(*roles.keys, title.alias("title")), roles.keys
    )
    return predict_interval(build_prediction_frame(titled_df, periods), width).select(
        *roles.keys,
        "date",
        roles.target,
        "yhat",
        "yhat_lower",
        "yhat_upper",
        lit(roles.target).alias("y_label"),
        "title",
    )


def error_chart(points: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return each backtest point's absolute error and the rolling RMSE at its horizon."""
    folds = collect_list(struct("cutoff", roles.target, "yhat")).alias("folds")
    return (
        compute_error_curve(points, roles, folds)
        .select(*roles.keys, "horizon", "rolling_rmse", inline("folds"))
        .select(
            *roles.keys,
            "cutoff",
            "horizon",
            roles.target,
            "yhat",
            F.abs(col("yhat") - col(roles.target)).alias("abs_error"),
            "rolling_rmse",
            concat(_series_name(roles), lit(" RMSE")).alias("title"),
        )
    )


def _series_name(roles: ColumnRoles) -> Column:
    return concat_ws(" ", *[col(key).cast("string") for key in roles.keys])
