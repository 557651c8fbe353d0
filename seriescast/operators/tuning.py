"""Per-series hyperparameter tuning and regressor selection based on holdout error."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    date_sub,
    explode,
    lit,
    row_number,
)

from seriescast.operators.backtest import (
    DEFAULT_SCHEDULE,
    BacktestSchedule,
    held_out,
    error_metrics,
    split_at_cutoff,
    get_trainable_folds,
)
from seriescast.operators.kernels import Points, make_series_udf, scale_time_axis
from seriescast.operators.models import (
    DEFAULT_SPEC,
    ModelSpec,
    describe_training_data,
    build_design_matrix,
    fit,
)
from seriescast.operators.predict import predict
from seriescast.operators.series import (
    MIN_DATES_TO_FIT,
    ColumnRoles,
    last_date,
    alias_measures_by_index,
)
from seriescast.operators.solver import Posterior, build_trend_matrix

_SELECTION_SCHEMA = "chosen array<string>, start_rmse double, final_rmse double"


def compare_prior_scales(
    series_df: DataFrame,
    roles: ColumnRoles,
    prior_scales: Sequence[float],
    spec: ModelSpec = DEFAULT_SPEC,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Backtest each changepoint prior scale and flag the lowest RMSE per series as ``chosen``.

    Ties go to the smaller scale.
    """
    scales = explode(lit([float(scale) for scale in prior_scales]))
    trials_df = get_trainable_folds(series_df, roles, schedule).withColumn(
        "prior_scale", scales
    )
    rmse_window = Window.partitionBy(*roles.keys).orderBy(
        asc_nulls_last("rmse"), "prior_scale"
    )
    return (
        predict(held_out(fit(trials_df, roles, spec, prior_scale=col("prior_scale"))))
        .groupBy(*roles.keys, "prior_scale")
        .agg(*error_metrics(roles))
        .withColumn("chosen", row_number().over(rmse_window) == 1)
    )


def forward_selection(
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    schedule: BacktestSchedule = DEFAULT_SCHEDULE,
    min_gain: float = 0.01,
) -> DataFrame:
    """Greedily add regressors while the relative RMSE improvement exceeds ``min_gain``.

    The last ``schedule.horizon`` days are the test set, and at least ``schedule.initial`` training
    dates are required. Measures may have any names but must be non-null at every point, as in the
    output of ``build_histories``. Training statistics and design matrices are computed once per
    series and reused across trials, so no shuffle is needed. Returns ``n_train``, ``n_test``, the
    ``chosen`` array, ``start_rmse`` and ``final_rmse``.
    """
    original_names = roles.regressors
    series_df, roles = alias_measures_by_index(series_df, roles)
    cutoff = date_sub(last_date(), schedule.horizon)
    split_df = split_at_cutoff(series_df.withColumn("cutoff", cutoff), schedule.horizon)
    select_fn = functools.partial(
        _select_series_regressors, spec, roles, original_names, min_gain
    )
    selection = make_series_udf(select_fn, _SELECTION_SCHEMA)(
        concat("points", "test"), "shape"
    )
    return (
        split_df.where(col("n_train") >= schedule.initial)
        .withColumn("shape", describe_training_data("points", roles, spec))
        .withColumn("selection", selection)
        .select(*roles.keys, "n_train", "n_test", "selection.*")
    )


def _select_series_regressors(
    spec: ModelSpec,
    roles: ColumnRoles,
    names: Sequence[str],
    min_gain: float,
    points: Points,
    shape: dict,
) -> dict:
    if shape["n_obs"] < MIN_DATES_TO_FIT:
        return {}
    holdout_rmse = _make_holdout_error_fn(spec, roles, points, shape)
    selected, errors = [], [holdout_rmse([])]
    if not errors[0] < math.inf:
        return {}
    for _ in names:
        trial_errors = {
            i: holdout_rmse([*selected, i])
            for i in range(len(names))
            if i not in selected
        }
        candidates = [
            i
            for i, error in trial_errors.items()
            if error < (1 - min_gain) * errors[-1]
        ]
        if not candidates:
            break
        # Compare as float32 so rounding differences are ties, which go to the earliest regressor.
        selected.append(min(candidates, key=lambda i: np.float32(trial_errors[i])))
        errors.append(trial_errors[selected[-1]])
    return {
        "chosen": [names[i] for i in selected],
        "start_rmse": errors[0],
        "final_rmse": errors[-1],
    }


def _make_holdout_error_fn(
    spec: ModelSpec, roles: ColumnRoles, points: Points, shape: dict
) -> Callable[[list[int]], float]:
    """Build a function mapping regressor indices to holdout RMSE, or infinity if the fit fails."""
    days = points["date"]
    y = points[roles.target]
    n_train = shape["n_obs"]
    y_scale = shape["y_scale"]
    _, knots = scale_time_axis(days[:n_train], shape["changepoints"])
    trend_matrix = build_trend_matrix(
        (days - days[0]) / (days[n_train - 1] - days[0]), knots
    )
    features = build_design_matrix(spec, roles.regressors, points, shape)
    n_seasonal = len(features) - len(roles.regressors)
    hyperparams = (
        spec.changepoint_prior_scale,
        spec.effect_prior_scale,
        spec.multiplicative,
    )
    train_data = y[:n_train] / y_scale, trend_matrix[:, :n_train].copy()
    trend_warm_start = np.zeros(len(trend_matrix))

    def holdout_rmse(regressor_indices: list[int]) -> float:
        feature_indices = [
            *range(n_seasonal),
            *(n_seasonal + i for i in sorted(regressor_indices)),
        ]
        warm_start = np.r_[trend_warm_start, np.zeros(len(feature_indices))]
        try:
            with np.errstate(over="raise", divide="raise", invalid="raise"):
                solution, _ = Posterior(
                    *train_data, features[feature_indices, :n_train], *hyperparams
                ).mode(warm_start)
        except (np.linalg.LinAlgError, FloatingPointError):
            return math.inf
        trend_warm_start[:] = warm_start[: len(trend_matrix)]
        trend_coefs, betas = np.split(solution.coefficients, [len(trend_matrix)])
        trend = trend_coefs @ trend_matrix[:, n_train:]
        effect = betas @ features[feature_indices, n_train:]
        yhat = y_scale * (trend + (trend * effect if spec.multiplicative else effect))
        return math.sqrt(np.mean((yhat - y[n_train:]) ** 2))

    return holdout_rmse
