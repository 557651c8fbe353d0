"""Generate and summarize forecasts from packed series with fitted model columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_and,
    col,
    date_add,
    explode,
    row_number,
    sequence,
    try_divide,
    when,
)

from seriescast.functions.numeric import relative_change
from seriescast.functions.text import format_change_summary, format_overall_summary
from seriescast.operators.keys import all_of
from seriescast.operators.models import (
    DEFAULT_SPEC,
    ModelSpec,
    fit_chained_models,
    regressor_model,
)
from seriescast.operators.predict import fill_future_regressors, predict
from seriescast.operators.series import (
    FORECAST_DAYS,
    ColumnRoles,
    extend,
    keep_last_points,
    alias_measures_by_index,
)

MEAN_COLUMNS = ("actual_mean", "past_mean", "forecast_mean")
SUMMARY_COLUMNS = ("date", *MEAN_COLUMNS, "mean_change")


def build_prediction_frame(
    fitted_df: DataFrame, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Return historical rows with observed regressors and future rows with forecast regressors."""
    return fill_future_regressors(extend(fitted_df, periods))


def forecast(fitted_df: DataFrame, periods: int = FORECAST_DAYS) -> DataFrame:
    """Predict ``yhat`` for every historical point and for ``periods`` future days.

    Expects series fitted by ``fit_chained_models``.
    """
    return predict(build_prediction_frame(fitted_df, periods))


def forecast_ahead(fitted_df: DataFrame, periods: int = FORECAST_DAYS) -> DataFrame:
    """Return only the future rows of ``forecast``."""
    return forecast(keep_last_points(fitted_df, 1), periods).where("is_future")


def build_model_calendar(
    models_df: DataFrame, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Return one row per day from each model's first date to ``periods`` days after its last.

    The series history is not required.
    """
    dates = sequence("model.first_date", date_add("model.last_date", periods))
    calendar_df = models_df.withColumn("date", explode(dates))
    return calendar_df.withColumn("is_future", col("date") > col("model.last_date"))


def summarize_forecasts(
    fitted_df: DataFrame, roles: ColumnRoles, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Return one row per series comparing the next ``periods`` days with its last ``periods`` points.

    ``past_mean`` averages fitted values, so ``mean_change`` compares model output on both sides;
    ``actual_mean`` averages the observed values on the same dates. ``converged`` is false if any of
    the series' fits reached the iteration limit.
    """
    model_cols = ["model", *map(regressor_model, roles.regressors)]
    is_past = ~col("is_future")
    past_mean = col("past_mean")
    forecast_mean = col("forecast_mean")
    mean_change = relative_change(past_mean, forecast_mean)
    return (
        forecast(keep_last_points(fitted_df, periods), periods)
        .groupBy(*roles.keys)
        .agg(
            F.max("model.n_obs").alias("n_obs"),
            F.max("model.rmse").alias("rmse"),
            bool_and(all_of(col(name)["converged"] for name in model_cols)).alias(
                "converged"
            ),
            F.max(when(is_past, col("date"))).alias("date"),
            avg(roles.target).alias("actual_mean"),
            avg(when(is_past, col("yhat"))).alias("past_mean"),
            avg(when(~is_past, col("yhat"))).alias("forecast_mean"),
        )
        .withColumns(
            {
                "mean_change": mean_change,
                "sentence": format_change_summary(
                    past_mean, forecast_mean, mean_change, periods
                ),
            }
        )
    )


def outlook(
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast the regressors, forecast the target from them, and summarize each series.

    Measure columns are aliased internally, so they may have any names.
    """
    series_df, roles = alias_measures_by_index(series_df, roles)
    return summarize_forecasts(
        fit_chained_models(series_df, roles, spec), roles, periods
    )


def summarize_overall(
    summaries_df: DataFrame, roles: ColumnRoles, subjects: str
) -> DataFrame:
    """Aggregate all series into one row of unweighted averages.

    ``subjects`` is the plural noun for the series in ``sentence`` and in the count column's name.
    """
    past_mean = col("past_mean")
    forecast_mean = col("forecast_mean")
    ratio_pct = try_divide(100 * forecast_mean, past_mean)
    sentence = format_overall_summary(
        col(f"n_{subjects}"),
        col("last_date"),
        past_mean,
        forecast_mean,
        ratio_pct - 100,
        subjects=subjects,
        measure=roles.target,
    )
    return summaries_df.agg(
        F.count("*").alias(f"n_{subjects}"),
        F.max("date").alias("last_date"),
        *[avg(name).alias(name) for name in MEAN_COLUMNS],
    ).withColumns(
        {"ratio_pct": ratio_pct, "change_pct": ratio_pct - 100, "sentence": sentence}
    )


def sort_by_forecast_mean(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``forecast_mean`` ascending, breaking ties by ``keys``.

    A global sort reads its input twice, first to sample it, so pass materialized summaries.
    """
    return summaries_df.orderBy(asc_nulls_last("forecast_mean"), *keys)


def get_lowest_forecasts(
    summaries_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Return the ``count`` lowest forecasts with their rank in ``place``.

    The limit is applied first, so the unpartitioned window moves only those rows to a single task.
    """
    rank_window = Window.orderBy(asc_nulls_last("forecast_mean"), *keys)
    lowest_df = sort_by_forecast_mean(summaries_df, keys).limit(count)
    return lowest_df.withColumn("place", row_number().over(rank_window)).orderBy(
        "place"
    )
