"""Profile the daily district series and prepare model inputs from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when

from seriescast.functions.features import scaled_time
from seriescast.functions.numeric import snap_to_zero
from seriescast.operators import regressors, series
from seriescast.operators.backtest import DEFAULT_SCHEDULE
from seriescast.operators.models import DEFAULT_SPEC, describe_training_data
from seriescast.operators.series import FORECAST_DAYS
from seriescast.plans.tables import (
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_ALL_ROLES,
    DISTRICT_KEYS,
    load_district_series,
    table,
)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's date range, gaps, and eligibility for forecasting and backtesting."""
    return series.compute_coverage(
        _load_district_days(spark, data_dir, "deaths"),
        DEATHS_ONLY_ROLES,
        DEFAULT_SCHEDULE.span,
    )


def series_tail(
    spark: SparkSession, data_dir: str, periods: int = FORECAST_DAYS
) -> DataFrame:
    """Return each district's last ``periods`` rows and the ``periods`` rows before them."""
    period_label = when(col("from_end") <= periods, "last").otherwise("before")
    tail_df = series.tail(
        _load_district_days(spark, data_dir, "deaths", "cases"),
        DISTRICT_KEYS,
        2 * periods,
    )
    return tail_df.select(
        *DISTRICT_KEYS,
        "date",
        "from_end",
        period_label.alias("period"),
        "deaths",
        "cases",
    )


def recent_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's mean deaths over its last 90 observations with the previous 90."""
    observed_df = series.get_observed_days(
        table(spark, data_dir, "district_days"), DEATHS_ONLY_ROLES
    )
    return series.compute_period_change(observed_df, DEATHS_ONLY_ROLES)


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's prediction dates: its historical dates plus the next 90 days."""
    return series.extend(load_district_series(spark, data_dir, measures=()))


def future_regressor_frame(
    spark: SparkSession, data_dir: str, scenario: str = "base"
) -> DataFrame:
    """Append the regressor values planned under ``scenario`` to each district's observed values."""
    daily_df, plans_df = (
        table(spark, data_dir, name) for name in ("district_days", "district_plans")
    )
    return regressors.append_planned_regressors(
        daily_df, plans_df, DEATHS_FROM_ALL_ROLES, scenario
    )


def missing_future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the future dates on which a plan is missing regressor values, before any fitting."""
    daily_df, plans_df = (
        table(spark, data_dir, name) for name in ("district_days", "district_plans")
    )
    return regressors.find_plan_gaps(daily_df, plans_df, DEATHS_FROM_ALL_ROLES)


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale time and deaths per district so that all districts can share the same priors."""
    series_with_stats = _load_series_shapes(spark, data_dir)
    return series.explode_points(series_with_stats).select(
        *DISTRICT_KEYS,
        "date",
        _scaled_time_column(),
        "shape.y_scale",
        (col("deaths") / col("shape.y_scale")).alias("y_scaled"),
    )


def changepoint_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate changepoint dates for each district's trend."""
    return (
        _load_series_shapes(spark, data_dir)
        .select(
            *DISTRICT_KEYS, "shape", posexplode("shape.changepoints").alias("j", "date")
        )
        .select(
            *DISTRICT_KEYS, (col("j") + 1).alias("j"), "date", _scaled_time_column()
        )
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly and yearly Fourier terms for every district and date."""
    fourier_terms = {
        name: sql
        for seasonality in DEFAULT_SPEC.seasonalities
        for name, sql in seasonality.terms().items()
    }
    return (
        _load_district_days(spark, data_dir)
        .withColumns({name: expr(sql) for name, sql in fourier_terms.items()})
        .withColumns({name: snap_to_zero(col(name)) for name in fourier_terms})
    )


def standardize_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each regressor per district, leaving binary and constant regressors unchanged."""
    observed_df = _load_district_days(
        spark, data_dir, *DEATHS_FROM_ALL_ROLES.measures
    ).where(col("deaths").isNotNull())
    packed_series = series.pack_series(observed_df, DISTRICT_KEYS, in_blocks=False)
    return regressors.standardize(packed_series, DEATHS_FROM_ALL_ROLES).select(
        *DISTRICT_KEYS,
        "date",
        "regressor",
        snap_to_zero(col("centre")).alias("centre"),
        "spread",
        snap_to_zero(col("z")).alias("z"),
    )


def _load_district_days(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return series.deduplicate_days(
        table(spark, data_dir, "district_days"), DISTRICT_KEYS, measures
    )


def _load_series_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    histories = series.build_histories(
        table(spark, data_dir, "district_days"), DEATHS_ONLY_ROLES, min_dates=1
    )
    return histories.withColumn(
        "shape", describe_training_data("points", DEATHS_ONLY_ROLES, DEFAULT_SPEC)
    )


def _scaled_time_column() -> Column:
    first_date = col("shape.first_date")
    last_date = col("shape.last_date")
    return scaled_time(col("date"), first_date, last_date).alias("t")
