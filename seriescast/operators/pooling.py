"""Fit a multiplicative weekly seasonality shared by a pool of series.

A value is modelled as its series' level times the pool's factor for the weekday, such that
modelled and observed totals agree for every series and every weekday. The levels have a closed
form, which leaves seven unknowns per pool for Newton's method. Each iteration is a plain
aggregation over the series, so a pool never has to fit into one task.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    count,
    expr,
    inline,
)

from seriescast.operators.keys import explode_salts, salt_key
from seriescast.operators.series import ColumnRoles
from seriescast.workspace import materialize

_WEEKDAYS = range(7)
_MAX_STEPS = 100
# Newton's method converges quadratically, so only rounding error remains after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


def fit_weekday_factors(
    daily_df: DataFrame, roles: ColumnRoles, pool_keys: Sequence[str]
) -> DataFrame:
    """Fit seven factors with mean 1 per group of ``pool_keys``, a subset of the series keys.

    Negative values are excluded, as are series without a positive total on every weekday.
    ``weekday`` runs from 1 for Monday to 7 for Sunday.
    """
    pool_keys = list(pool_keys)
    series_df = materialize(_sum_by_weekday(daily_df.dropna(subset=pool_keys), roles))
    unconverged_df = materialize(
        series_df.groupBy(*pool_keys).agg(
            _weekday_array("sum(totals[{w}]) / sum(sizes[{w}])", "factors")
        )
    )
    converged_dfs = []
    for _ in range(_MAX_STEPS):
        updated_df = materialize(
            _update_factors(
                _join_pool_factors(series_df, unconverged_df, pool_keys), pool_keys
            )
        )
        converged_dfs.append(updated_df.where(col("step") < _CONVERGENCE_TOLERANCE))
        unconverged_df = updated_df.where(col("step") >= _CONVERGENCE_TOLERANCE).select(
            *pool_keys, "factors"
        )
        if unconverged_df.isEmpty():
            break
    else:
        raise RuntimeError(f"Weekday factors did not converge in {_MAX_STEPS} steps")
    weekday_structs = arrays_zip(
        _weekday_array("{w} + 1", "weekday"), "sizes", "totals", "factors"
    )
    value_cols = ["n_rows", roles.target, "factor"]
    return (
        functools.reduce(DataFrame.unionByName, converged_dfs)
        .select(
            *pool_keys,
            "n_series",
            inline(weekday_structs).alias("weekday", *value_cols),
        )
        .select(*pool_keys, "weekday", "n_series", *value_cols)
    )


def _weekday_array(template: str, name: str) -> Column:
    """Build an array column from the SQL ``template``, with ``{w}`` set to each weekday from 0 to 6."""
    return expr(f"array({', '.join(template.format(w=w) for w in _WEEKDAYS)})").alias(
        name
    )


def _sum_by_weekday(daily_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    return (
        daily_df.where(col(roles.target) >= 0)
        .groupBy(*roles.keys)
        .agg(
            _weekday_array("count_if(weekday(date) = {w})", "sizes"),
            _weekday_array(
                f"sum(if(weekday(date) = {{w}}, `{roles.target}`, 0))", "totals"
            ),
            F.sum(roles.target).alias("total"),
        )
        .where(array_min("totals") > 0)
        .withColumn("salt", salt_key(roles.keys))
    )


def _join_pool_factors(
    series_df: DataFrame, factors_df: DataFrame, pool_keys: list[str]
) -> DataFrame:
    """Join each series to its pool's factors, salting the key to spread large pools across tasks."""
    return series_df.join(
        factors_df.withColumn("salt", explode_salts()), [*pool_keys, "salt"]
    )


def _update_factors(series_df: DataFrame, pool_keys: list[str]) -> DataFrame:
    exposure_sql = " + ".join(f"sizes[{w}] * factors[{w}]" for w in _WEEKDAYS)
    products = [
        _weekday_array(f"sum(total * shares[{v}] * shares[{{w}}])", "row")
        for v in _WEEKDAYS
    ]
    newton_step_udf = arrow_udf(_newton_step, "factors array<double>, step double")
    return (
        series_df.withColumn("exposure", expr(exposure_sql))
        .select("*", _weekday_array("sizes[{w}] * factors[{w}] / exposure", "shares"))
        .groupBy(*pool_keys, "factors")
        .agg(
            count("*").alias("n_series"),
            _weekday_array("sum(sizes[{w}])", "sizes"),
            _weekday_array("sum(totals[{w}])", "totals"),
            concat(*products).alias("products"),
        )
        .withColumn("next", newton_step_udf("factors", "totals", "products"))
        .select(*pool_keys, "n_series", "sizes", "totals", "next.*")
    )


def _newton_step(factors: pa.Array, totals: pa.Array, products: pa.Array) -> pa.Array:
    """Take a damped Newton step on each pool's log factors, holding Monday's fixed."""
    current_factors, observed_totals = (
        array.flatten().to_numpy().reshape(-1, 7) for array in (factors, totals)
    )
    cross_products = products.flatten().to_numpy().reshape(-1, 7, 7)
    modelled_totals = cross_products.sum(axis=2)
    hessian = modelled_totals[:, :, None] * np.eye(7) - cross_products
    step = np.zeros_like(current_factors)
    step[:, 1:] = np.linalg.solve(
        hessian[:, 1:, 1:], (observed_totals - modelled_totals)[:, 1:, None]
    )[:, :, 0]
    step_size = np.ptp(step, axis=1, keepdims=True) + np.finfo(float).tiny
    updated_factors = current_factors * np.exp(step * (np.log1p(step_size) / step_size))
    updated_factors /= updated_factors.mean(axis=1, keepdims=True)
    columns = [
        pa.array(list(updated_factors), pa.list_(pa.float64())),
        pa.array(step_size[:, 0]),
    ]
    return pa.StructArray.from_arrays(columns, ["factors", "step"])
