"""Operators for daily time series in long and packed format.

The *long* format (``daily_df``) has key columns, ``date`` and one column per measure. The *packed*
format (``series_df``) has one row per key, with a ``points`` array sorted by date. Points are
deduplicated, so row size is bounded by the date range however many input rows share the key.
A packed series can be fitted, split into folds, predicted and summarized without further joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_sub,
    datediff,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FractionalType,
    NumericType,
    StructField,
    StructType,
)

from seriescast.functions.dates import future_date_array
from seriescast.functions.numeric import finite_or_null, relative_change
from seriescast.operators.keys import all_of
from seriescast.workspace import repartition_for_compute

FORECAST_DAYS = 90
MIN_DATES_TO_FIT = 2

_DAYS_PER_BLOCK = 64
# Forecast and backtest output columns, which would silently overwrite a measure of the same name.
_RESERVED_COLUMNS = frozenset(
    "date is_future horizon model trend weekly yearly effect yhat cutoff fold baseline".split()
)


@dataclass(frozen=True)
class ColumnRoles:
    """The key, target and regressor column names of a series."""

    keys: tuple[str, ...]
    target: str
    regressors: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], target: str) -> ColumnRoles:
        """Infer roles from ``df``, using all other numeric or boolean columns as regressors."""
        other_fields = df.drop(*keys, target).schema
        regressor_types = (NumericType, BooleanType)
        names = (
            field.name
            for field in other_fields
            if isinstance(field.dataType, regressor_types)
        )
        return cls(tuple(keys), target, tuple(names))

    @property
    def measures(self) -> tuple[str, ...]:
        return (self.target, *self.regressors)

    def per(self, *keys: str) -> ColumnRoles:
        """Return a copy with ``keys`` appended to the key columns."""
        return replace(self, keys=(*self.keys, *keys))

    def alone(self, measure: str) -> ColumnRoles:
        """Return roles for a univariate forecast of ``measure``, with no regressors."""
        return ColumnRoles(self.keys, measure)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_measures_by_index(
    series_df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, ColumnRoles]:
    """Rename the measures to ``measure_<index>`` in the series and roles to avoid collisions."""
    aliases = {name: f"measure_{index}" for index, name in enumerate(roles.measures)}
    points_type = series_df.schema["points"].dataType
    fields = [
        StructField(aliases.get(field.name, field.name), field.dataType, field.nullable)
        for field in points_type.elementType
    ]
    renamed_points = col("points").cast(
        ArrayType(StructType(fields), points_type.containsNull)
    )
    target, *regressors = aliases.values()
    return series_df.withColumn("points", renamed_points), ColumnRoles(
        roles.keys, target, tuple(regressors)
    )


def validate_measure_names(roles: ColumnRoles) -> None:
    """Raise ``ValueError`` if a measure name collides with a reserved output column."""
    if conflicts := sorted(
        name for name in roles.measures if name.lower() in _RESERVED_COLUMNS
    ):
        raise ValueError(
            f"Results are named {conflicts} too; rename them or use number_measures"
        )


def require_columns(df: DataFrame, names: Sequence[str], description: str) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any of the required columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The {description} have no column for: {', '.join(missing)}")


def deduplicate_days(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct keys, date and measures of ``df``, with NaN and infinity set to null.

    Rows with the same keys and date are expected to be exact duplicates.
    """
    require_columns(df, [*keys, "date", *measures], "daily rows")
    measure_cols = [
        _normalize_measure(df.schema[name]).alias(name) for name in measures
    ]
    daily_df = df.select(*keys, col("date").cast("date"), *measure_cols)
    return daily_df.where(col("date").isNotNull()).distinct()


def _normalize_measure(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, FractionalType):
        return finite_or_null(value.cast("double"))
    return value.cast("int") if isinstance(field.dataType, BooleanType) else value


def get_observed_days(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the deduplicated daily rows where the target and all regressors are finite."""
    daily_df = deduplicate_days(df, roles.keys, roles.measures)
    daily_df = daily_df.where(
        all_of(column(name).isNotNull() for name in roles.measures)
    )
    # No nulls remain; coalesce only marks the columns non-nullable, which skips later null checks.
    return daily_df.withColumns(
        {name: coalesce(column(name), lit(0)) for name in roles.measures}
    )


def pack_series(
    daily_df: DataFrame, keys: Sequence[str], in_blocks: bool = True
) -> DataFrame:
    """Pack daily rows into one row per series, repartitioned for model fitting.

    Duplicates are removed map-side before the first shuffle. That shuffle is keyed by series and
    date block, so a skewed series with many duplicates is aggregated across several tasks.

    With ``in_blocks=False`` the shuffle is keyed by series only, and each task emits at most one
    point per series and date. Spark then skips the second shuffle if the partition counts match,
    as is usual on a cluster, but may coalesce small partitions. Use this for work that is cheap
    compared with a fit.
    """
    point = struct("date", *map(column, daily_df.drop(*keys, "date").columns))
    if not in_blocks:
        series_df = daily_df.groupBy(*keys).agg(
            sort_array(collect_set(point)).alias("points")
        )
        return repartition_for_compute(series_df, *keys)
    block_id = expr(f"unix_date(date) div {_DAYS_PER_BLOCK}")
    blocks_df = daily_df.groupBy(*keys, block_id).agg(
        collect_set(point).alias("points")
    )
    points = sort_array(flatten(collect_list("points")))
    return (
        repartition_for_compute(blocks_df, *keys)
        .groupBy(*keys)
        .agg(points.alias("points"))
    )


def build_histories(
    df: DataFrame, roles: ColumnRoles, min_dates: int = MIN_DATES_TO_FIT
) -> DataFrame:
    """Pack the observed days of ``df``, keeping series with at least ``min_dates`` points."""
    return pack_series(get_observed_days(df, roles), roles.keys).where(
        size("points") >= min_dates
    )


def filter_observed_points(series_df: DataFrame, measures: Sequence[str]) -> Column:
    """Return the ``points`` array filtered to elements where all ``measures`` are non-null."""
    point_schema = series_df.schema["points"].dataType.elementType
    predicates = [
        f"point.`{name}` IS NOT NULL"
        for name in measures
        if point_schema[name].nullable
    ]
    return expr(
        f"filter(points, point -> {' AND '.join(predicates)})"
        if predicates
        else "points"
    )


def last_date() -> Column:
    """Return the date of the last point in a packed series."""
    return expr("try_element_at(points, -1).date")


def keep_last_points(series_df: DataFrame, count: int) -> DataFrame:
    """Truncate each series to its last ``count`` points."""
    start = greatest(size("points") - count, lit(0)) + 1
    return series_df.withColumn("points", F.slice("points", start, count))


def explode_points(series_df: DataFrame, points_col: str = "points") -> DataFrame:
    """Explode ``points_col`` into one row per element, keeping the series-level columns."""
    return series_df.select(
        *series_df.drop("points", points_col).columns, inline(points_col)
    )


def generate_future_days(
    series_df: DataFrame, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Generate ``periods`` daily rows after each series' last date, with a 1-based ``horizon``."""
    future_dates = posexplode(future_date_array(last_date(), periods)).alias(
        "horizon", "date"
    )
    future_df = series_df.select(*series_df.drop("points").columns, future_dates)
    return future_df.withColumn("horizon", col("horizon") + 1)


def extend(series_df: DataFrame, periods: int = FORECAST_DAYS) -> DataFrame:
    """Explode each series into daily rows and append ``periods`` future days. Gaps are not filled.

    Future rows have ``is_future`` set, a 1-based ``horizon`` and null measures. An empty series
    produces one row with a null date, so that it still appears in summaries.
    """
    passthrough_cols = series_df.drop("points").columns
    measures = series_df.schema["points"].dataType.elementType.names[1:]
    all_dates = concat(col("points.date"), future_date_array(last_date(), periods))
    # Extract the last date before exploding; otherwise the whole array is copied into every row.
    daily_df = series_df.withColumn("last_point", last_date()).select(
        *passthrough_cols,
        "last_point",
        inline_outer(arrays_zip(all_dates, "points")).alias("date", "point"),
    )
    is_future = col("date") > col("last_point")
    return daily_df.select(
        *passthrough_cols,
        "date",
        is_future.alias("is_future"),
        when(is_future, datediff("date", "last_point")).alias("horizon"),
        *[col("point")[name].alias(name) for name in measures],
    )


def fill_calendar(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack ``daily_df`` into series, zero-filling missing dates over the global date range."""
    measure_fields = [
        field for field in daily_df.schema if field.name not in (*keys, "date")
    ]
    date_range_df = daily_df.select(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    all_dates = sequence("span.first", "span.last")
    zeros = [lit(0).cast(field.dataType).alias(field.name) for field in measure_fields]
    missing_points = transform(
        array_except(all_dates, col("points.date")),
        lambda date: struct(date.alias("date"), *zeros),
    )
    series_df = pack_series(daily_df, keys).withColumn("span", date_range_df.scalar())
    return series_df.select(
        *keys, sort_array(concat("points", missing_points)).alias("points")
    )


def get_lookback_date(df: DataFrame, days: int) -> Column:
    """Return the latest date in ``df`` minus ``days``, as a literal to allow predicate pushdown."""
    return lit(df.agg(date_sub(F.max("date"), days)).first()[0]).cast("date")


def tail(
    daily_df: DataFrame, keys: Sequence[str], count: int, offset: int = 0
) -> DataFrame:
    """Return the latest ``count`` rows per series, skipping ``offset``, ranked in ``from_end``."""
    window = Window.partitionBy(*keys).orderBy(desc("date"))
    ranked_df = daily_df.withColumn("from_end", row_number().over(window))
    return ranked_df.where(col("from_end").between(offset + 1, offset + count))


def compute_period_change(
    daily_df: DataFrame, roles: ColumnRoles, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Compare the target mean of each series' last ``periods`` rows with the preceding period."""
    is_recent = col("from_end") <= periods
    recent, earlier = (
        when(condition, col(roles.target)) for condition in (is_recent, ~is_recent)
    )
    return (
        tail(daily_df, roles.keys, 2 * periods)
        .groupBy(*roles.keys)
        .agg(
            F.max("date").alias("date"),
            F.count(recent).alias("n_recent"),
            F.count(earlier).alias("n_earlier"),
            avg(recent).alias("recent_mean"),
            avg(earlier).alias("earlier_mean"),
        )
        .withColumn(
            "mean_change", relative_change(col("earlier_mean"), col("recent_mean"))
        )
    )


def compute_coverage(
    daily_df: DataFrame, roles: ColumnRoles, backtest_span: int
) -> DataFrame:
    """Report each series' date range, longest gap and eligibility for fitting and backtesting."""
    window = Window.partitionBy(*roles.keys).orderBy("date")
    target = col(roles.target)
    observed_date = when(target.isNotNull(), col("date"))
    status = (
        when(F.count(target) < MIN_DATES_TO_FIT, "too_short")
        .when(F.min(target) == F.max(target), "constant")
        .otherwise("ok")
    )
    can_backtest = datediff(F.max(observed_date), F.min(observed_date)) >= backtest_span
    return (
        daily_df.withColumn("gap", datediff("date", lag("date").over(window)) - 1)
        .groupBy(*roles.keys)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_dates"),
            coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
            F.count(target).alias("n_obs"),
            F.max(observed_date).alias("last_observed"),
            status.alias("status"),
            coalesce(can_backtest, lit(False)).alias("can_backtest"),
        )
    )
