"""Evaluate fitted models with column expressions only.

Every function here takes rows that contain a ``date``, a model column and the model's regressors.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, size, sqrt, when

from seriescast.functions.dates import bisect_right_sql
from seriescast.functions.features import scaled_time
from seriescast.operators.models import ModelSpec, regressor_model, get_model_spec
from seriescast.operators.series import column

INTERVAL_WIDTH = 0.8
# An observation counts as outside its interval only if it misses by more than rounding error.
_INTERVAL_TOLERANCE = 1e-6


def predict(df: DataFrame, model_col: str = "model", output: str = "yhat") -> DataFrame:
    """Add the unclipped prediction of the model in ``model_col`` as column ``output``."""
    return df.withColumn(output, expr(_prediction_sql(df, model_col)))


def predict_components(df: DataFrame) -> DataFrame:
    """Add ``trend``, one column per seasonality, ``<regressor>_effect`` and ``yhat``.

    The trend is in target units. The other components are fractions of the trend in a
    multiplicative model, and in target units in an additive one. ``effect`` is their sum.
    """
    spec, regressors = get_model_spec(df)
    effects = _effects_sql("model", spec, regressors)
    components = {"trend": _trend_sql("model", spec), **effects}
    return (
        df.withColumns({name: expr(sql) for name, sql in components.items()})
        .withColumn("effect", sum(map(column, effects), lit(0.0)))
        .withColumn("yhat", expr(_combine_components_sql(spec, "trend", "effect")))
    )


def predict_interval(df: DataFrame, width: float = INTERVAL_WIDTH) -> DataFrame:
    """Add the components and a central prediction interval from ``yhat_lower`` to ``yhat_upper``.

    The interval covers observation noise and, beyond the training period, future slope changes with
    the same frequency and magnitude as the fitted ones. Their variance has a closed form, so the
    bounds need no simulation and are deterministic.
    """
    if not 0 < width < 1:
        raise ValueError("The width of a band must lie between 0 and 1")
    spec, _ = get_model_spec(df)
    model = col("model")
    t = scaled_time(col("date"), model["first_date"], model["last_date"])
    scaled_horizon = greatest(t - 1, lit(0.0))
    slope_change = model["mean_bend"] * (
        1 + col("effect") if spec.multiplicative else 1
    )
    trend_variance = (
        2
        * size(model["changepoints"])
        * F.pow(slope_change, 2)
        * F.pow(scaled_horizon, 3)
        / 3
    )
    stddev = model["y_scale"] * sqrt(F.pow(model["sigma"], 2) + trend_variance)
    margin = NormalDist().inv_cdf((1 + width) / 2) * stddev
    return predict_components(df).withColumns(
        {"yhat_lower": col("yhat") - margin, "yhat_upper": col("yhat") + margin}
    )


def compare_with_interval(
    interval_df: DataFrame, observed_col: str, output: str, inside_label: str
) -> DataFrame:
    """Add ``output``: ``high``, ``low`` or ``inside_label``; null where there is no interval."""
    value = col(observed_col)
    label = (
        when(value - col("yhat_upper") > _INTERVAL_TOLERANCE, "high")
        .when(col("yhat_lower") - value > _INTERVAL_TOLERANCE, "low")
        .when(col("yhat").isNotNull(), inside_label)
    )
    return interval_df.withColumn(output, label)


def fill_future_regressors(df: DataFrame) -> DataFrame:
    """Replace each regressor with its own forecast where ``is_future``, keeping observed values."""
    _, regressors = get_model_spec(df)
    return df.withColumns(
        {
            name: expr(
                f"if(is_future, {_prediction_sql(df, regressor_model(name))}, `{name}`)"
            )
            for name in regressors
        }
    )


def _prediction_sql(df: DataFrame, model_col: str) -> str:
    spec, regressors = get_model_spec(df, model_col)
    effects = _effects_sql(model_col, spec, regressors).values()
    return _combine_components_sql(
        spec, _trend_sql(model_col, spec), " + ".join(["0D", *effects])
    )


def _combine_components_sql(spec: ModelSpec, trend: str, effect: str) -> str:
    return (
        f"{trend} * (1 + ({effect}))"
        if spec.multiplicative
        else f"{trend} + ({effect})"
    )


def _trend_sql(model_col: str, spec: ModelSpec) -> str:
    """Build SQL that finds the date's linear trend segment by binary search and evaluates it.

    Expanding one hinge term per changepoint instead makes a generated method too large for the
    JVM's JIT compiler, and the stage ten times slower.
    """
    segment_index = bisect_right_sql(
        f"`{model_col}`.changepoints", "date", spec.changepoint_count
    )
    elapsed_days = f"datediff(date, `{model_col}`.first_date)"
    segment_value = f"get(`{model_col}`.intercepts, piece) + get(`{model_col}`.slopes, piece) * {elapsed_days}"
    return f"transform(array({segment_index}), piece -> {segment_value})[0]"


def _effects_sql(
    model_col: str, spec: ModelSpec, regressors: tuple[str, ...]
) -> dict[str, str]:
    """Return the SQL for each seasonality's and regressor's contribution, keyed by component name."""
    features = {
        season.name: list(season.terms().values()) for season in spec.seasonalities
    }
    for position, name in enumerate(regressors):
        scaling = f"get(`{model_col}`.scalings, {position})"
        features[f"{name}_effect"] = [
            f"((`{name}` - {scaling}.centre) / {scaling}.spread)"
        ]
    scale_prefix = "" if spec.multiplicative else f"`{model_col}`.y_scale * "
    effects, beta_offset = {}, 0
    for name, terms in features.items():
        weighted_terms = [
            f"get(`{model_col}`.betas, {i}) * {term}"
            for i, term in enumerate(terms, beta_offset)
        ]
        effects[name] = f"{scale_prefix}({' + '.join(weighted_terms)})"
        beta_offset += len(terms)
    return effects
