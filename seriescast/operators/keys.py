"""Filter, join and count rows by their keys."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

_NUM_SALT_BUCKETS = 32
# So many short keys take some 20 MB as a hash table.
_BROADCAST_KEYS = 200_000


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def all_not_null(names: Sequence[str]) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def below(key: str, bound: str | None) -> Column:
    """True for keys strictly below ``bound`` in code-point order; for all without a bound."""
    return col(key) < bound if bound else lit(True)


def salt_key(keys: Sequence[str]) -> Column:
    """An extra join key that splits a hot group evenly by its members' ``keys``."""
    return pmod(F.hash(*keys), lit(_NUM_SALT_BUCKETS))


def explode_salts() -> Column:
    """One row per value of ``salt``, for the other side of that join."""
    return explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))


def union_with_label(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """The rows of all ``frames`` under the union of their columns, each named in ``label``."""
    named = [
        frame.select(lit(name).alias(label), "*") for name, frame in frames.items()
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), named
    )


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys occur in ``wanted``. Null counts as a value."""
    return join_null_safe(rows, wanted.select(*keys), keys, "left_semi")


def prefilter_by_broadcast(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """At least the rows that agree with a row of ``wanted``, found without a shuffle.

    If too many are wanted to broadcast them, all rows stay, as a join would shuffle them all.
    """
    if wanted.count() > _BROADCAST_KEYS:
        return rows
    return semi_join(rows, broadcast(wanted), wanted.columns)


def anti_join(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys do not occur in ``unwanted``. Null counts as a value."""
    return join_null_safe(rows, unwanted.select(*keys), keys, "left_anti")


def join_null_safe(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``others`` to ``rows`` on ``keys``. Null counts as a value, as it does in a group."""
    renamed = {key: f"other_{key}" for key in keys}
    same = all_of(col(key).eqNullSafe(col(other)) for key, other in renamed.items())
    return rows.join(others.withColumnsRenamed(renamed), same, how).drop(
        *renamed.values()
    )


def count_keys(rows: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row with ``n_rows`` and the exact distinct count of each named group of columns.

    Null counts as a value. Rows are first reduced to their distinct keys, so that only those are
    multiplied by the several distinct counts.
    """
    columns = list(dict.fromkeys(name for group in groups.values() for name in group))
    return (
        rows.groupBy(*columns)
        .agg(count("*").alias("n_rows"))
        .agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            *[
                count_distinct(struct(*group)).alias(name)
                for name, group in groups.items()
            ],
        )
    )
