"""Numeric expressions for counts and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    lit,
    sqrt,
    substring_index,
    try_divide,
    when,
)

ROUNDING_TOLERANCE = 1e-9
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def parse_count(cell: Column) -> Column:
    """Parse a plain decimal string as a 32-bit integer, truncating any fraction; null if invalid."""
    return when(
        cell.rlike(_DECIMAL_PATTERN), substring_index(cell, ".", 1).try_cast("int")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column, tolerance: float = ROUNDING_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove rounding error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def increment(count: Column, previous: Column) -> Column:
    """Return the change in a cumulative count, which may be negative; 0 if either input is null."""
    return coalesce(count.cast("bigint") - previous, lit(0))


def relative_change(old: Column, new: Column) -> Column:
    """Return the change from ``old`` to ``new`` as a fraction of ``old``; null if ``old`` is 0."""
    return try_divide(new - old, old)


def squared_error(predicted: Column, observed: Column) -> Column:
    return F.pow(predicted.cast("double") - observed, 2)


def rmse(predicted: Column, observed: Column) -> Column:
    """Return an aggregate expression for the root mean squared error of a group."""
    return sqrt(avg(squared_error(predicted, observed)))


def array_sum(values: Column) -> Column:
    """Sum an array from left to right, so the floating-point result is deterministic."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
