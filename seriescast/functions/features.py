"""Model features: scaling, candidate changepoints and seasonal Fourier terms.

Per-series statistics are computed over date-ordered arrays, so they are independent of partitioning
and apply unchanged to the training split of a backtest fold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import datediff, try_divide


@dataclass(frozen=True)
class Seasonality:
    """A Fourier seasonality with a period of ``period`` days and ``order`` harmonics."""

    name: str
    period: float
    order: int

    def terms(self) -> dict[str, str]:
        """Return SQL for each Fourier term of ``date``, keyed by name in coefficient order."""
        phase = f"pmod(unix_date(date), {float(self.period)!r}D)"
        return {
            f"{self.name}_{trig_fn}_{n}": f"{trig_fn}({2 * math.pi * n / self.period!r}D * {phase})"
            for n in range(1, self.order + 1)
            for trig_fn in ("sin", "cos")
        }


WEEKLY = Seasonality("weekly", 7, 3)
YEARLY = Seasonality("yearly", 365.25, 10)


def scaled_time(date: Column, start: Column, end: Column) -> Column:
    """Scale ``date`` linearly from 0 at ``start`` to 1 at ``end``; null if they are the same day."""
    return try_divide(datediff(date, start), datediff(end, start))


def target_scale_sql(values: str) -> str:
    """Return SQL for an array's maximum absolute value, or 1 if that is 0 or null."""
    max_abs = f"greatest(double(array_max({values})), -double(array_min({values})))"
    return f"if({max_abs} > 0, {max_abs}, 1D)"


def changepoint_dates_sql(points: str, max_changepoints: int, fraction: float) -> str:
    """Return SQL for evenly spaced changepoint dates in the first ``fraction`` of ``points``."""
    last_index = f"(int(size({points}) * {float(fraction)!r}D) - 1)"
    n_changepoints = f"least({max_changepoints:d}, {last_index})"
    return f"""if(
        {n_changepoints} >= 1,
        transform(sequence(1, {n_changepoints}), j -> {points}[int(round(j * {last_index} / {n_changepoints}))].date),
        array()
    )"""


def regressor_scaling_sql(values: str) -> str:
    """Return SQL for an array's mean and sample standard deviation as ``struct<centre, spread>``.

    Constant and binary (0/1) regressors are not standardized: they get centre 0 and spread 1.
    """
    mean = f"aggregate({values}, 0D, (total, x) -> total + x) / size({values})"
    deviations = f"zip_with({values}, array_repeat({mean}, size({values})), (x, mean) -> x - mean)"
    variance = f"aggregate({deviations}, 0D, (total, x) -> total + x * x) / (size({values}) - 1)"
    return f"""if(
        array_min({values}) < array_max({values}) AND exists({values}, x -> x NOT IN (0, 1)),
        struct({mean} AS centre, sqrt({variance}) AS spread),
        struct(0D AS centre, 1D AS spread)
    )"""
