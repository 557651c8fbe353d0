"""Future regressor values, either supplied in a plan or forecast from their own history.

A plan has the series keys, a ``scenario``, a ``date`` and one column per regressor. Plan values
are always matched by date, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from seriescast.functions.dates import future_date_array
from seriescast.functions.features import regressor_scaling_sql
from seriescast.operators.keys import explode_salts, salt_key
from seriescast.operators.models import (
    DEFAULT_SPEC,
    ModelSpec,
    fit_models,
    regressor_model,
)
from seriescast.operators.predict import predict
from seriescast.operators.series import (
    FORECAST_DAYS,
    ColumnRoles,
    deduplicate_days,
    generate_future_days,
    filter_observed_points,
    pack_series,
    require_columns,
    explode_points,
)
from seriescast.workspace import materialize_for_join


def standardize(series_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per point and non-null regressor, with ``centre``, ``spread`` and z-score ``z``."""
    non_null_values = {
        f"{name}_scaling": array_compact(f"points.`{name}`")
        for name in roles.regressors
    }
    scalings = {
        col_name: expr(regressor_scaling_sql(f"`{col_name}`"))
        for col_name in non_null_values
    }
    regressor_structs = [
        struct(
            lit(name).alias("regressor"),
            col(name).cast("double").alias("value"),
            f"{name}_scaling.*",
        )
        for name in roles.regressors
    ]
    return (
        explode_points(series_df.withColumns(non_null_values).withColumns(scalings))
        .select(*roles.keys, "date", inline(array(*regressor_structs)))
        .where(col("value").isNotNull())
        .withColumn("z", (col("value") - col("centre")) / col("spread"))
    )


def forecast_each(
    series_df: DataFrame,
    roles: ColumnRoles,
    spec: ModelSpec = DEFAULT_SPEC,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each regressor from its own history, as one column each over the series' future days."""
    roles_by_model = {
        regressor_model(name): roles.alone(name) for name in roles.regressors
    }
    future_df = generate_future_days(
        fit_models(series_df, roles_by_model, spec), periods
    )
    for name in roles.regressors:
        future_df = predict(future_df, regressor_model(name), output=name)
    return future_df.select(*roles.keys, "date", "horizon", *roles.regressors)


def append_planned_regressors(
    history_df: DataFrame,
    plans_df: DataFrame,
    roles: ColumnRoles,
    scenario: str,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Union each series' observed regressors with the future values planned under ``scenario``.

    ``source`` is ``observed``, ``planned`` or, for a future day without a plan row, ``missing``.
    """
    join_keys = [*roles.keys, "date"]
    planned_df = _distinct_plan_days(plans_df, roles).where(col("scenario") == scenario)
    source = when(col("scenario").isNull(), "missing").otherwise("planned")
    future_df = _future_dates(history_df, roles.keys, periods).join(
        planned_df, join_keys, "left"
    )
    observed_df = deduplicate_days(history_df, roles.keys, roles.regressors)
    return observed_df.select(
        *join_keys, lit("observed").alias("source"), *roles.regressors
    ).unionByName(
        future_df.select(*join_keys, source.alias("source"), *roles.regressors)
    )


def find_plan_gaps(
    history_df: DataFrame,
    plans_df: DataFrame,
    roles: ColumnRoles,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Find the future days on which a series lacks a regressor value, for each scenario in ``plans_df``.

    Every series needs every scenario. The cross join is written as an equi-join on a salt, so neither
    side has to be small. Each series-scenario pair stays a single row, and only its gaps are exploded.
    """
    join_keys = [*roles.keys, "scenario"]
    n_null = sum(col(name).isNull().cast("int") for name in roles.regressors)
    planned_df = pack_series(
        _distinct_plan_days(plans_df, roles).select(
            *join_keys, "date", n_null.alias("n_null")
        ),
        join_keys,
    )
    scenarios_df = materialize_for_join(
        plans_df.select("scenario").distinct().withColumn("salt", explode_salts())
    )
    required_df = (
        history_df.groupBy(*roles.keys)
        .agg(F.max("date").alias("last"))
        .withColumn("salt", salt_key(roles.keys))
        .join(scenarios_df, "salt")
    )

    def build_gap_struct(date: Column, reason: str, n_missing: Column) -> Column:
        return struct(
            date.alias("date"), lit(reason).alias("reason"), n_missing.alias("n")
        )

    future_dates = future_date_array(col("last"), periods)
    missing_dates = coalesce(
        array_except(future_dates, col("points.date")), future_dates
    )
    incomplete_points = F.filter(
        "points",
        lambda point: (point["n_null"] > 0)
        & datediff(point["date"], "last").between(1, periods),
    )
    gaps = concat(
        transform(
            missing_dates,
            lambda date: build_gap_struct(date, "no_row", lit(len(roles.regressors))),
        ),
        coalesce(
            transform(
                incomplete_points,
                lambda point: build_gap_struct(
                    point["date"], "no_value", point["n_null"]
                ),
            ),
            array(),
        ),
    )
    joined_df = required_df.join(planned_df.hint("merge"), join_keys, "left")
    return joined_df.select(
        *join_keys, inline(gaps).alias("date", "reason", "n_missing")
    )


def join_scenario_plans(
    models_df: DataFrame,
    plans_df: DataFrame,
    roles: ColumnRoles,
    periods: int = FORECAST_DAYS,
) -> DataFrame:
    """Return one row per model and scenario of its series, with the valid planned ``points``.

    ``n_missing`` counts the days that lack a value among the ``periods`` after the model's last date.
    """
    scenarios_df = pack_series(
        _distinct_plan_days(plans_df, roles), [*roles.keys, "scenario"]
    )
    valid_points = F.filter(
        filter_observed_points(scenarios_df, roles.regressors),
        lambda point: datediff(point["date"], "model.last_date").between(1, periods),
    )
    # Spark's size estimates ignore array lengths, so neither side is safe to broadcast.
    return (
        scenarios_df.join(models_df.hint("merge"), list(roles.keys))
        .withColumn("points", valid_points)
        .withColumn("n_missing", periods - size("points"))
    )


def predict_scenarios(scenarios_df: DataFrame) -> DataFrame:
    """Predict ``yhat`` for each day of the complete scenarios from ``join_scenario_plans``."""
    return predict(explode_points(scenarios_df.where(col("n_missing") == 0)))


def _distinct_plan_days(plans_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    keys = [*roles.keys, "scenario"]
    require_columns(plans_df, [*keys, "date", *roles.regressors], "plans")
    return deduplicate_days(plans_df, keys, roles.regressors)


def _future_dates(
    history_df: DataFrame, keys: Sequence[str], periods: int
) -> DataFrame:
    last_dates_df = history_df.groupBy(*keys).agg(F.max("date").alias("date"))
    return last_dates_df.withColumn(
        "date", explode(future_date_array(col("date"), periods))
    )
