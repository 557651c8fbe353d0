"""Correct trend-and-seasonality forecasts with a small autoregressive neural network.

The target and each regressor first get their own trend-and-seasonality model. The lagged residuals
of those models feed a network with one hidden layer and sparse weights, as in AR-Net
(Triebe, Laptev and Rajagopal, 2019). The network predicts every measure's residual one day ahead
and is applied recursively to its own predictions over the forecast horizon.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, struct

from seriescast.operators.kernels import Points, make_series_udf
from seriescast.operators.models import (
    DEFAULT_SPEC,
    ModelSpec,
    fit_models,
    regressor_model,
)
from seriescast.operators.predict import predict
from seriescast.operators.series import FORECAST_DAYS, ColumnRoles, extend, pack_series


@dataclass(frozen=True)
class NetworkSpec:
    """Network hyperparameters.

    ``lags`` is the number of input days per measure. ``sparsity`` scales the L1 penalty that
    shrinks weak input weights to zero.
    """

    lags: int = 49
    hidden: int = 8
    epochs: int = 80
    learning_rate: float = 0.03
    sparsity: float = 1.5
    weight_decay: float = 0.01
    seed: int = 0


def neural_forecast(
    series_df: DataFrame,
    roles: ColumnRoles,
    network: NetworkSpec = NetworkSpec(),
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast ``yhat`` per series and future day as the seasonal ``base`` plus the ``lag_effect``.

    Missing days, including those before a series starts, are zero-filled in the lagged inputs and
    excluded from the training targets, so series of any length use the same code path.
    """
    roles_by_model = {
        regressor_model(name): roles.alone(name) for name in roles.measures
    }
    daily_df = extend(fit_models(series_df, roles_by_model, spec), periods)
    for name in roles.measures:
        daily_df = predict(daily_df, regressor_model(name), output=f"{name}_base")
    residuals_df = daily_df.select(
        *roles.keys,
        "date",
        "horizon",
        col(f"{roles.target}_base").alias("base"),
        *[(col(name) - col(f"{name}_base")).alias(name) for name in roles.measures],
    )
    lag_effects_udf = make_series_udf(
        functools.partial(_predict_lag_effects, network, roles.measures),
        "effects array<double>",
    )
    future_points = arrays_zip(F.slice("points", -periods, periods), "network.effects")
    return (
        pack_series(residuals_df, roles.keys)
        .withColumn(
            "network", lag_effects_udf("points", struct(lit(periods).alias("periods")))
        )
        .select(*roles.keys, inline(future_points).alias("day", "lag_effect"))
        .select(*roles.keys, "day.date", "day.horizon", "day.base", "lag_effect")
        .withColumn("yhat", col("base") + col("lag_effect"))
    )


def _predict_lag_effects(
    network: NetworkSpec, measures: tuple[str, ...], points: Points, settings: dict
) -> dict:
    is_past = np.isnan(points["horizon"])
    day_offsets = (points["date"][is_past] - points["date"][0]).astype(int)
    residuals = np.nan_to_num(
        np.column_stack([points[name][is_past] for name in measures])
    )
    scale = np.abs(residuals).mean(axis=0)
    padded = np.zeros(
        (network.lags + day_offsets[-1] + 1 + settings["periods"], len(measures))
    )
    # windows[n] is a view of the days before day n, so it reflects later writes to values.
    windows = sliding_window_view(padded, network.lags, axis=0)
    values = padded[network.lags :]
    values[day_offsets] = residuals / np.where(scale > 0, scale, 1)
    # Reporting backlogs and corrections are large outliers. arcsinh preserves their order while
    # keeping them from dominating the inputs.
    w_in, w_out = _train_network(
        np.arcsinh(windows[day_offsets]).reshape(len(day_offsets), -1),
        values[day_offsets],
        network,
    )
    for day in range(day_offsets[-1] + 1, len(values)):
        values[day] = np.tanh(np.arcsinh(windows[day]).ravel() @ w_in) @ w_out
    return {"effects": scale[0] * values[day_offsets[-1] + 1 :, 0]}


def _train_network(
    inputs: np.ndarray, targets: np.ndarray, network: NetworkSpec
) -> list[np.ndarray]:
    """Fit both layers' weights with full-batch Adam, learning rate decay and a pseudo-Huber loss."""
    rng = np.random.default_rng(network.seed)
    w_in = rng.normal(0, 0.01, (inputs.shape[1], network.hidden))
    w_out = rng.normal(0, 0.5, (network.hidden, targets.shape[1]))
    weights = [w_in, w_out]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    # Spurious correlations shrink as 1 / sqrt(number of days), so scale the penalty to match.
    l1_penalty = network.sparsity / np.sqrt(len(targets))
    for epoch in range(1, network.epochs + 1):
        hidden = np.tanh(inputs @ w_in)
        error = hidden @ w_out - targets
        error /= np.hypot(1, error) * len(targets)
        gradients = [
            inputs.T @ (error @ w_out.T * (1 - hidden**2)) + l1_penalty * np.sign(w_in),
            hidden.T @ error + network.weight_decay * w_out,
        ]
        step_size = network.learning_rate * (1 - (epoch - 1) / network.epochs)
        step_size *= np.sqrt(1 - 0.99**epoch) / (1 - 0.8**epoch)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.2 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
