"""Fit a trend-and-seasonality model to every series.

The model follows Taylor and Letham, "Forecasting at Scale" (2017). With time ``t`` scaled to
run from 0 to 1 over the history and changepoints ``s_j``::

    target / y_scale = (m + k*t + sum_j deltas[j] * max(t - s_j, 0)) * (1 + betas . X)

``X`` holds the seasonal terms followed by the standardized regressors. A fitted model is a struct
column. Its specification is stored as column metadata, which survives a Parquet round trip, so
prediction always uses the same features as training.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, lit, size, struct

from seriescast.functions.features import (
    WEEKLY,
    YEARLY,
    Seasonality,
    changepoint_dates_sql,
    regressor_scaling_sql,
    target_scale_sql,
)
from seriescast.operators.kernels import Points, make_series_udf, scale_time_axis
from seriescast.operators.series import (
    MIN_DATES_TO_FIT,
    ColumnRoles,
    filter_observed_points,
    validate_measure_names,
)
from seriescast.operators.solver import (
    Posterior,
    build_fourier_matrix,
    build_trend_matrix,
)

# Minimum absolute slope change, in scaled target and time units, for a significant changepoint.
SLOPE_CHANGE_THRESHOLD = 0.01

_PARAMETER_SCHEMA = """
    status string, converged boolean, k double, m double, deltas array<double>,
    betas array<double>, sigma double, rmse double, mean_bend double,
    intercepts array<double>, slopes array<double>
"""


@dataclass(frozen=True)
class ModelSpec:
    """Model structure and prior scales.

    A larger ``changepoint_prior_scale`` makes the trend more flexible. ``effect_prior_scale``
    does the same for the coefficients of seasonal terms and regressors.
    """

    changepoint_prior_scale: float = 0.5
    changepoint_count: int = 25
    changepoint_share: float = 0.8
    seasonalities: tuple[Seasonality, ...] = (WEEKLY, YEARLY)
    effect_prior_scale: float = 10.0
    multiplicative: bool = True

    def __post_init__(self):
        if self.changepoint_prior_scale <= 0 or self.effect_prior_scale <= 0:
            raise ValueError("Prior scales must be positive")
        if self.changepoint_count < 0 or not 0 < self.changepoint_share < 1:
            raise ValueError(
                "Changepoints need a count of 0 or more and a share between 0 and 1"
            )


DEFAULT_SPEC = ModelSpec()


def regressor_model(name: str) -> str:
    """Return the name of the model column for regressor ``name``."""
    return re.sub(r"\W", lambda match: f"_{ord(match[0]):x}_", name) + "_model"


def fit(
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    prior_scale: Column | None = None,
) -> DataFrame:
    """Fit the target of each packed series and add the result as a ``model`` column.

    ``prior_scale`` overrides ``spec.changepoint_prior_scale`` per row.
    """
    return fit_models(series_df, {"model": roles}, spec, prior_scale)


def fit_chained_models(
    series_df: DataFrame, roles: ColumnRoles, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit the target's ``model``, plus one model per regressor to forecast its future values."""
    regressor_roles = {
        regressor_model(name): roles.alone(name) for name in roles.regressors
    }
    return fit_models(series_df, {**regressor_roles, "model": roles}, spec)


def fit_models(
    series_df: DataFrame,
    roles_by_model: Mapping[str, ColumnRoles],
    spec: ModelSpec = DEFAULT_SPEC,
    prior_scale: Column | None = None,
) -> DataFrame:
    """Add one fitted model column per entry of ``roles_by_model``, in one pass without a shuffle.

    Each model trains on the points where its own measures are present. Its ``status`` is
    ``fitted``, ``constant``, ``not_converged``, ``too_short`` or ``failed``. A ``not_converged`` fit
    keeps the best parameters found; ``too_short`` and ``failed`` leave parameters and predictions
    null. A failure in one series does not affect the others.
    """
    for roles in roles_by_model.values():
        validate_measure_names(roles)
    if prior_scale is None:
        prior_scale = lit(float(spec.changepoint_prior_scale))
    training_exprs = {}
    shape_exprs = {}
    param_exprs = {}
    model_exprs = []
    for name, roles in roles_by_model.items():
        points_col = f"{name}_points"
        shape_col = f"{name}_shape"
        params_col = f"{name}_parameters"
        fit_udf = make_series_udf(
            functools.partial(_solve, spec, roles.measures), _PARAMETER_SCHEMA
        )
        training_exprs[points_col] = filter_observed_points(series_df, roles.measures)
        shape_exprs[shape_col] = describe_training_data(
            points_col, roles, spec
        ).withField("prior_scale", prior_scale)
        param_exprs[params_col] = fit_udf(points_col, shape_col)
        metadata = {
            "spec": json.dumps({**asdict(spec), "regressors": roles.regressors})
        }
        model_exprs.append(
            struct(f"{shape_col}.*", f"{params_col}.*").alias(name, metadata=metadata)
        )
    fitted_df = (
        series_df.withColumns(training_exprs)
        .withColumns(shape_exprs)
        .withColumns(param_exprs)
    )
    return fitted_df.select(*series_df.columns, *model_exprs)


def describe_training_data(points: str, roles: ColumnRoles, spec: ModelSpec) -> Column:
    """Build a struct of the training data's size, date range, scaling factors and changepoints."""
    scalings_sql = ", ".join(
        regressor_scaling_sql(f"`{points}`.`{name}`") for name in roles.regressors
    )
    changepoints_sql = changepoint_dates_sql(
        f"`{points}`", spec.changepoint_count, spec.changepoint_share
    )
    return expr(f"""struct(
        bigint(size(`{points}`)) AS n_obs,
        get(`{points}`, 0).date AS first_date,
        try_element_at(`{points}`, -1).date AS last_date,
        {target_scale_sql(f"`{points}`.`{roles.target}`")} AS y_scale,
        {changepoints_sql} AS changepoints,
        cast(array({scalings_sql}) AS array<struct<centre double, spread double>>) AS scalings
    )""")


def get_model_spec(
    df: DataFrame, model: str = "model"
) -> tuple[ModelSpec, tuple[str, ...]]:
    """Read the specification and regressor names from the metadata of column ``model``."""
    if model not in df.columns or "spec" not in df.schema[model].metadata:
        raise ValueError(f"Column {model} does not hold a fitted model")
    spec_fields = json.loads(df.schema[model].metadata["spec"])
    regressors = tuple(spec_fields.pop("regressors"))
    seasonalities = tuple(
        Seasonality(**season) for season in spec_fields.pop("seasonalities")
    )
    return ModelSpec(seasonalities=seasonalities, **spec_fields), regressors


def extract_slope_changes(
    models_df: DataFrame, roles: ColumnRoles, threshold: float = SLOPE_CHANGE_THRESHOLD
) -> DataFrame:
    """Return one row per changepoint with the trend slope before and after, in target units per day."""
    n_changepoints = size("model.changepoints")
    slope_changes = arrays_zip(
        "model.changepoints",
        F.slice("model.slopes", 1, n_changepoints),
        F.slice("model.slopes", 2, n_changepoints),
        "model.deltas",
    )
    return models_df.select(
        *roles.keys,
        inline(slope_changes).alias("date", "slope_before", "slope_after", "delta"),
    ).withColumn("significant", F.abs("delta") >= threshold)


def _solve(
    spec: ModelSpec, measures: tuple[str, ...], points: Points, shape: dict
) -> dict:
    if shape["n_obs"] < MIN_DATES_TO_FIT:
        return {"status": "too_short"}
    try:
        with np.errstate(over="raise", divide="raise", invalid="raise"):
            return _fit_map_estimate(spec, measures, points, shape)
    except (np.linalg.LinAlgError, FloatingPointError):
        return {"status": "failed"}


def build_design_matrix(
    spec: ModelSpec, regressors: Sequence[str], points: Points, shape: dict
) -> np.ndarray:
    """Stack the seasonal terms and then the standardized regressors, one row per feature.

    The first ``n_obs`` points are the training data.
    """
    days = points["date"]
    features = [np.empty((0, len(days)))]
    features += [
        build_fourier_matrix(days, season.period, season.order)
        for season in spec.seasonalities
    ]
    for name, scaling in zip(regressors, shape["scalings"]):
        # Zero out constant regressors: they carry no signal and must not rescale the trend.
        has_variance = np.ptp(points[name][: shape["n_obs"]]) > 0
        features.append(
            (points[name] - scaling["centre"]) / scaling["spread"] * has_variance
        )
    return np.vstack(features)


def _fit_map_estimate(
    spec: ModelSpec, measures: tuple[str, ...], points: Points, shape: dict
) -> dict:
    days = points["date"]
    y = points[measures[0]]
    y_scale = shape["y_scale"]
    t, knots = scale_time_axis(days, shape["changepoints"])
    solution, converged = Posterior(
        y / y_scale,
        build_trend_matrix(t, knots),
        build_design_matrix(spec, measures[1:], points, shape),
        shape["prior_scale"],
        spec.effect_prior_scale,
        spec.multiplicative,
    ).mode()
    (m, k), deltas, betas = np.split(solution.coefficients, [2, 2 + len(knots)])
    status = "fitted" if np.ptp(y) > 0 else "constant"
    return {
        "status": status if converged else "not_converged",
        "converged": converged,
        "k": k,
        "m": m,
        "deltas": deltas,
        "betas": betas,
        "sigma": np.sqrt(solution.variance),
        "rmse": y_scale * np.sqrt(np.mean(solution.residuals**2)),
        "mean_bend": np.abs(deltas).sum() / max(len(deltas), 1),
        "intercepts": y_scale * np.cumsum(np.r_[m, -deltas * knots]),
        "slopes": y_scale * np.cumsum(np.r_[k, deltas]) / (days[-1] - days[0]),
    }
