"""Simplified models: linear trend, linear trend with weekday intercepts, piecewise linear trend."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    greatest,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    zeroifnull,
)

from seriescast.functions.dates import future_date_array
from seriescast.functions.numeric import relative_change, snap_to_zero
from seriescast.operators.kernels import Points, make_series_udf, scale_time_axis
from seriescast.operators.models import (
    DEFAULT_SPEC,
    SLOPE_CHANGE_THRESHOLD,
    ModelSpec,
    describe_training_data,
)
from seriescast.operators.series import FORECAST_DAYS, MIN_DATES_TO_FIT, ColumnRoles
from seriescast.operators.solver import (
    ConvergenceError,
    solve_lasso,
    build_trend_matrix,
)
from seriescast.workspace import materialize

_SPARSE_FIT_SCHEMA = (
    "objective double, rss double, total_bend double, n_bends int, last_trend double"
)
_EXACT_FIT_TOLERANCE = 1e-6


def compute_linear_trend_stats(
    df: DataFrame, keys: Sequence[str], date: Column, value: Column
) -> DataFrame:
    """Compute sufficient statistics per key for a linear trend in the daily sums of ``value``.

    The statistics are mergeable, so they can be pre-aggregated by a finer-grained key before the
    joins that supply the series keys.
    """
    day = unix_date(date).cast("double")
    return (
        df.where(date.isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(value).alias("total"),
            F.sum(day * value).alias("moment"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
    )


def forecast_linear_trend(
    stats_df: DataFrame, keys: Sequence[str], periods: int = FORECAST_DAYS
) -> DataFrame:
    """Return the mean of the linear trend over the last and the next ``periods`` days.

    ``stats_df`` is the output of ``compute_linear_trend_stats``. All series share one date range,
    in which missing days count as 0. They add nothing to the sums, so they are never generated.
    """
    agg_funcs = {"total": F.sum, "moment": F.sum, "first": F.min, "last": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    merged_df = materialize(stats_df.groupBy(*keys).agg(*agg_exprs))
    date_range_df = merged_df.select(
        struct(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    first = col("span.first")
    last = col("span.last")
    total = col("total")
    n, midpoint = last - first + 1, (first + last) / 2
    slope = zeroifnull(
        try_divide(col("moment") - midpoint * total, n * (n * n - 1) / 12)
    )

    def mean_between(start: Column, stop: Column) -> Column:
        return snap_to_zero(total / n + slope * ((start + stop) / 2 - midpoint))

    return (
        merged_df.withColumn("span", date_range_df.scalar())
        .select(
            *keys,
            date_from_unix_date(last.cast("int")).alias("date"),
            mean_between(greatest(first, last - periods + 1), last).alias("past_mean"),
            mean_between(last + 1, last + periods).alias("forecast_mean"),
        )
        .withColumn(
            "mean_change", relative_change(col("past_mean"), col("forecast_mean"))
        )
    )


def forecast_weekday_trend(
    daily_df: DataFrame, roles: ColumnRoles, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast with a shared ``slope`` and one intercept per weekday, fitted by least squares.

    The slope is estimated from deviations from the weekday means, so two aggregations fit all
    series. ``yhat`` is null for weekdays that are missing from the history.
    """
    day = unix_date("date")
    value = col(roles.target)
    weekday_stats_df = daily_df.groupBy(
        *roles.keys, weekday("date").alias("weekday")
    ).agg(
        count("*").alias("n_obs"),
        F.max("date").alias("last"),
        struct(avg(day).alias("day"), avg(value).alias("value")).alias("mean"),
        regr_sxx(value, day).alias("sxx"),
        regr_sxy(value, day).alias("sxy"),
    )
    models_df = weekday_stats_df.groupBy(*roles.keys).agg(
        F.sum("n_obs").alias("n_obs"),
        F.max("last").alias("last"),
        zeroifnull(try_divide(F.sum("sxy"), F.sum("sxx"))).alias("slope"),
        map_from_entries(collect_list(struct("weekday", "mean"))).alias("means"),
    )
    weekday_mean = try_element_at("means", weekday("date"))
    slope = col("slope")
    return (
        models_df.where(col("n_obs") >= MIN_DATES_TO_FIT)
        .withColumn("date", explode(future_date_array(col("last"), periods)))
        .select(
            *roles.keys,
            "date",
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(
                weekday_mean["value"] + slope * (day - weekday_mean["day"])
            ).alias("yhat"),
        )
    )


def fit_sparse_trend(
    series_df: DataFrame,
    roles: ColumnRoles,
    noise: float = 0.1,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit only a piecewise linear trend per series, with fixed ``noise`` on the scaled target.

    This is a lasso problem, so the minimum ``objective`` is unique and is found exactly. If the
    solver does not converge, the results for that series are null rather than suboptimal.
    """
    fit_fn = functools.partial(
        _solve_trend, roles.target, noise, spec.changepoint_prior_scale
    )
    return (
        series_df.withColumn("shape", describe_training_data("points", roles, spec))
        .withColumn(
            "fit", make_series_udf(fit_fn, _SPARSE_FIT_SCHEMA)("points", "shape")
        )
        .select(*roles.keys, "shape.n_obs", "fit.*")
    )


def _solve_trend(
    target: str, noise: float, bend_scale: float, points: Points, shape: dict
) -> dict:
    y = points[target] / shape["y_scale"]
    design = build_trend_matrix(*scale_time_axis(points["date"], shape["changepoints"]))
    penalty = np.repeat([0, noise**2 / bend_scale], [2, len(design) - 2])
    try:
        coefficients = solve_lasso(
            design @ design.T, design @ y, penalty, np.zeros(len(design))
        )
    except ConvergenceError:
        return {}
    trend = coefficients @ design
    slope_changes = np.abs(coefficients[2:])
    rss = np.sum((y - trend) ** 2)
    objective = rss / (2 * noise**2) + slope_changes.sum() / bend_scale
    return {
        "objective": objective if objective >= _EXACT_FIT_TOLERANCE else 0.0,
        "rss": rss,
        "total_bend": slope_changes.sum(),
        "n_bends": np.count_nonzero(slope_changes >= SLOPE_CHANGE_THRESHOLD),
        "last_trend": shape["y_scale"] * trend[-1],
    }
