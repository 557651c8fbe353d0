"""Rolling-origin evaluation: forecast from historical cutoffs and measure the error.

Each fold is one packed row containing its training ``points`` and its ``test`` points. The model
treats it like any other series, so scales and changepoints are derived from training data only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
)

from seriescast.functions.dates import bisect_right_sql
from seriescast.functions.numeric import array_sum, rmse
from seriescast.operators.models import DEFAULT_SPEC, ModelSpec, fit, fit_chained_models
from seriescast.operators.predict import (
    INTERVAL_WIDTH,
    fill_future_regressors,
    predict,
    predict_interval,
)
from seriescast.operators.series import MIN_DATES_TO_FIT, ColumnRoles, explode_points
from seriescast.workspace import repartition_for_compute

# The error curve's rolling window size is a series' test point count divided by this value.
_ROLLING_WINDOW_DIVISOR = 10
_DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class BacktestSchedule:
    """Cutoffs ``period`` days apart, with at least ``initial`` days before and ``horizon`` after."""

    horizon: int = 180
    period: int = 90
    initial: int = 540

    def __post_init__(self):
        if self.horizon < 1 or self.period < 1 or self.initial < 0:
            raise ValueError(
                "The horizon and the period must be positive, initial not negative"
            )

    @property
    def span(self) -> int:
        """The minimum number of days between a series' first and last date to produce one fold."""
        return self.initial + self.horizon


DEFAULT_SCHEDULE = BacktestSchedule()


def split_at_cutoff(series: DataFrame, horizon: int) -> DataFrame:
    """Split each row into training and test points at its ``cutoff``.

    ``points`` keeps the ``n_train`` points up to and including the cutoff, and ``test`` holds the
    ``n_test`` points in the following ``horizon`` days.
    """
    return (
        series.withColumn("n_train", expr(_count_points_through_sql(0)))
        .withColumn("n_test", expr(f"{_count_points_through_sql(horizon)} - n_train"))
        .withColumn("test", expr("slice(points, n_train + 1, n_test)"))
        .withColumn("points", expr("slice(points, 1, n_train)"))
    )


def _count_points_through_sql(days_after_cutoff: int) -> str:
    date = f"date_add(cutoff, {days_after_cutoff:d})"
    return f"bigint({bisect_right_sql('points', date, field='date')})"


def generate_folds(
    series: DataFrame, schedule: BacktestSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return one row per series and ``cutoff`` with test points, numbered oldest first by ``fold``.

    The total size of a series' folds is quadratic in its length, so a series with ``n`` folds is
    first distributed across ``sqrt(n)`` tasks, each of which generates about ``sqrt(n)`` folds.
    """
    latest = f"date_sub(try_element_at(points, -1).date, {schedule.horizon})"
    earliest = f"date_add(get(points, 0).date, {schedule.initial})"
    cutoffs_desc = f"sequence({latest}, {earliest}, INTERVAL -{schedule.period} DAYS)"
    cutoffs = expr(f"""filter(
        if({latest} >= {earliest}, reverse({cutoffs_desc}), null),
        cutoff -> {_count_points_through_sql(0)} < {_count_points_through_sql(schedule.horizon)}
    )""")
    shards_df = (
        series.withColumn("cutoffs", cutoffs)
        .withColumn("stride", sqrt(array_size("cutoffs")).cast("int"))
        .withColumn(
            "first_cutoff", expr("explode(if(stride > 0, sequence(1, stride), null))")
        )
    )
    cutoff_index = explode(sequence("first_cutoff", size("cutoffs"), "stride"))
    folds_df = (
        repartition_for_compute(
            shards_df, *series.drop("points").columns, "first_cutoff"
        )
        .withColumn("nth_cutoff", cutoff_index)
        .withColumn("cutoff", element_at("cutoffs", col("nth_cutoff")))
        .select(*series.columns, col("nth_cutoff").alias("fold"), "cutoff")
    )
    return split_at_cutoff(folds_df, schedule.horizon)


def explode_folds(folds: DataFrame) -> DataFrame:
    """Explode folds into one row per point, with its ``role`` and, for test rows, its ``horizon``."""
    is_test = col("date") > col("cutoff")
    return explode_points(
        folds.withColumn("test", concat("points", "test")), "test"
    ).withColumns(
        {
            "role": when(is_test, "test").otherwise("train"),
            "horizon": when(is_test, datediff("date", "cutoff")),
        }
    )


def get_trainable_folds(
    series: DataFrame, roles: ColumnRoles, schedule: BacktestSchedule
) -> DataFrame:
    """Return the folds with enough data to fit, each with its training mean as ``baseline``."""
    trainable_df = generate_folds(series, schedule).where(
        col("n_train") >= MIN_DATES_TO_FIT
    )
    train_mean = array_sum(col("points")[roles.target]) / col("n_train")
    return trainable_df.withColumn("baseline", train_mean)


def held_out(folds: DataFrame) -> DataFrame:
    """Return one row per test point, with its ``horizon``."""
    return explode_points(folds, "test").withColumn(
        "horizon", datediff("date", "cutoff")
    )


def backtest(
    series: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Refit at every cutoff and predict the test points as ``yhat``.

    Test points use their observed regressors, so the error excludes regressor forecast error;
    ``compare_chained_errors`` measures the difference.
    """
    return predict(
        held_out(fit(get_trainable_folds(series, roles, schedule), roles, spec))
    )


def compare_chained_errors(
    series: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compare each series' backtest error using observed versus forecast regressors."""
    points = held_out(
        fit_chained_models(get_trainable_folds(series, roles, schedule), roles, spec)
    )
    predictions_df = predict(points, output="yhat_known").withColumn(
        "is_future", lit(True)
    )
    observed = col(roles.target)
    return (
        predict(fill_future_regressors(predictions_df))
        .groupBy(*roles.keys)
        .agg(
            count_distinct("cutoff").alias("n_folds"),
            count("*").alias("n_points"),
            rmse(col("yhat_known"), observed).alias("rmse_known"),
            rmse(col("yhat"), observed).alias("rmse_chained"),
            rmse(col("baseline"), observed).alias("baseline_rmse"),
        )
    )


def compute_interval_coverage(
    series: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Compute prediction interval coverage and miss counts per series and 30-day horizon bucket."""
    points = held_out(fit(get_trainable_folds(series, roles, schedule), roles, spec))
    observed = col(roles.target)
    lower = col("yhat_lower")
    upper = col("yhat_upper")
    n_below = count_if(observed < lower)
    n_above = count_if(observed > upper)
    month_ahead = ceil(col("horizon") / _DAYS_PER_MONTH).cast("int")
    return (
        predict_interval(points, width)
        .groupBy(*roles.keys, month_ahead.alias("month_ahead"))
        .agg(
            count("*").alias("n_points"),
            n_below.alias("n_below"),
            n_above.alias("n_above"),
            (1 - (n_below + n_above) / count("*")).alias("coverage"),
            avg(upper - lower).alias("mean_width"),
        )
    )


def predict_seasonal_naive(folds: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Predict each test point as the latest training value on its weekday, else the latest overall."""
    # Check the last seven points first: they nearly always cover every weekday, avoiding a full scan.
    by_weekday = expr(f"""transform(
        sequence(0, 6),
        day -> coalesce(
            try_element_at(filter(slice(points, -7, 7), point -> weekday(point.date) = day), -1),
            try_element_at(filter(points, point -> weekday(point.date) = day), -1),
            try_element_at(points, -1)
        ).`{roles.target}`
    )""")
    points = held_out(folds.withColumn("by_weekday", by_weekday))
    return points.withColumn("yhat", get("by_weekday", weekday("date"))).drop(
        "by_weekday"
    )


def error_metrics(roles: ColumnRoles) -> list[Column]:
    """Return aggregate expressions for the backtest point count, model RMSE and baseline RMSE."""
    observed = col(roles.target)
    return [
        count("*").alias("n_points"),
        rmse(col("yhat"), observed).alias("rmse"),
        rmse(col("baseline"), observed).alias("baseline_rmse"),
    ]


def compute_horizon_metrics(points: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute ``error_metrics`` per series and horizon."""
    return points.groupBy(*roles.keys, "horizon").agg(*error_metrics(roles))


def compute_error_curve(
    points: DataFrame, roles: ColumnRoles, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_points``, ``rmse``, ``extra_aggs`` and ``rolling_rmse`` per series and horizon.

    The rolling window covers 10% of the series' points: those at the current horizon and the nearest
    shorter ones. Each point contributes its horizon's mean squared error, so a horizon can be
    partially included. ``rolling_rmse`` is null until there are enough points to fill the window.
    """
    rmse_expr = rmse(col("yhat"), col(roles.target))
    horizons_df = (
        repartition_for_compute(points, *roles.keys)
        .groupBy(*roles.keys, "horizon")
        .agg(count("*").alias("n_points"), rmse_expr.alias("rmse"), *extra_aggs)
    )
    # Window frame size cannot vary by series, so collect each series' few horizons into an array.
    fields = horizons_df.drop(*roles.keys).columns
    cumulative_count = F.sum("n_points").over(
        Window.partitionBy(*roles.keys).orderBy("horizon")
    )
    squared_errors = (
        "flatten(transform(curve, h -> array_repeat(h.rmse * h.rmse, int(h.n_points))))"
    )
    # Use indices, since slice inside a lambda would copy all the squared errors for every horizon.
    window_indices = "sequence(h.so_far - width, h.so_far - 1)"
    window_sum = (
        f"aggregate({window_indices}, 0D, (total, place) -> total + squares[place])"
    )
    rolling_rmse = f"if(h.so_far >= width, sqrt({window_sum} / width), null)"
    smoothed_curve = expr(f"transform(curve, h -> struct(h, {rolling_rmse}))")
    return (
        horizons_df.withColumn("so_far", cumulative_count.cast("int"))
        .groupBy(*roles.keys)
        .agg(sort_array(collect_list(struct(*fields, "so_far"))).alias("curve"))
        .withColumn("squares", expr(squared_errors))
        .withColumn(
            "width",
            expr(f"greatest(1, int(size(squares) div {_ROLLING_WINDOW_DIVISOR}))"),
        )
        .select(*roles.keys, inline(smoothed_curve).alias("h", "rolling_rmse"))
        .select(*roles.keys, *[f"h.{name}" for name in fields], "rolling_rmse")
    )
