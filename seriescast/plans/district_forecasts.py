"""Fit, persist and apply forecasting models of daily deaths per district."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, size, when

from seriescast.functions.numeric import snap_to_zero
from seriescast.operators import (
    custom,
    incremental,
    neural,
    pooling,
    regressors,
    trends,
)
from seriescast.operators.forecast import (
    MEAN_COLUMNS,
    SUMMARY_COLUMNS,
    forecast,
    build_model_calendar,
    outlook,
)
from seriescast.operators.models import fit, fit_chained_models, extract_slope_changes
from seriescast.operators.predict import (
    compare_with_interval,
    predict_interval,
    predict_components,
)
from seriescast.operators.series import (
    MIN_DATES_TO_FIT,
    ColumnRoles,
    get_lookback_date,
    extend,
    build_histories,
    get_observed_days,
    filter_observed_points,
    explode_points,
)
from seriescast.plans.tables import (
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_CASES_ROLES,
    DISTRICT_KEYS,
    STATE,
    load_district_histories,
    load_district_series,
    table,
)
from seriescast.sources.stored import StoredTable, hash_partition_expr
from seriescast.workspace import (
    materialize,
    new_scratch_path,
    write_and_reload,
    get_parallelism,
)

FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
DISTRICT_BUCKETS = 16
# An interrupted run loses at most this many series fits per task, about a minute of work.
SERIES_PER_TASK = 2000

logger = logging.getLogger(__name__)


def fit_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model per district, write the models to ``output``, and return their parameters."""
    fitted = fit(
        load_district_series(spark, data_dir, DEATHS_ONLY_ROLES.measures),
        DEATHS_ONLY_ROLES,
    )
    models = write_and_reload(
        fitted.drop("points"), output or new_scratch_path(spark, "models")
    )
    history_cols = ["n_obs", "first_date", "last_date", "y_scale"]
    param_cols = ["k", "m", "changepoints", "deltas", "betas", "sigma"]
    flattened_df = models.select(*DISTRICT_KEYS, "model.*")
    return flattened_df.select(
        *DISTRICT_KEYS, *history_cols, "status", *param_cols, "rmse"
    ).withColumn("changepoints", when(col("deltas").isNotNull(), col("changepoints")))


def predict_from_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the models, then predict with trend and seasonal components from the models alone."""
    fitted = fit(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )
    models = write_and_reload(
        fitted.drop("points"), output or new_scratch_path(spark, "models")
    )
    return predict_components(build_model_calendar(models)).select(
        *DISTRICT_KEYS, "date", "is_future", "trend", "weekly", "yearly", "yhat"
    )


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a univariate 90-day forecast for each district, with in-sample fitted values."""
    series = load_district_series(spark, data_dir, DEATHS_ONLY_ROLES.measures)
    eligible_series = series.where(
        size(filter_observed_points(series, ["deaths"])) >= MIN_DATES_TO_FIT
    )
    predictions = forecast(fit(eligible_series, DEATHS_ONLY_ROLES))
    return predictions.select(*DISTRICT_KEYS, "date", "is_future", "deaths", "yhat")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval for every fitted and forecast value."""
    fitted = fit(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )
    return predict_interval(extend(fitted)).select(
        *DISTRICT_KEYS, "date", "is_future", "deaths", *FORECAST_COLUMNS
    )


def forecast_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases, use them as a regressor in the deaths model, and return both by date."""
    fitted = fit_chained_models(
        load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    return forecast(fitted).select(
        *DISTRICT_KEYS,
        "date",
        "is_future",
        "deaths",
        col("cases").alias("cases_used"),
        "yhat",
    )


def forecast_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return univariate forecasts of the cases, weather and vaccination regressors in one table."""
    roles = ColumnRoles(
        DISTRICT_KEYS, "deaths", ("cases", "temperature", "humidity", "vaccine_pct")
    )
    return regressors.forecast_each(
        load_district_series(spark, data_dir, roles.regressors), roles
    )


def forecast_with_extra_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast deaths with every other measure in the table as a regressor."""
    daily_df = table(spark, data_dir, "district_days")
    roles = ColumnRoles.of(daily_df, DISTRICT_KEYS, "deaths")
    return outlook(build_histories(daily_df, roles), roles).select(
        *DISTRICT_KEYS, "n_obs", *SUMMARY_COLUMNS, "rmse"
    )


def forecast_scenarios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast deaths under each scenario of planned cases.

    Scenarios with missing future values are written to ``output`` and their count is logged.
    """
    output = output or new_scratch_path(spark, "rejected-scenarios")
    fitted = fit(
        load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    plans_df = table(spark, data_dir, "district_plans")
    scenarios_df = regressors.join_scenario_plans(
        fitted.drop("points"), plans_df, DEATHS_FROM_CASES_ROLES
    )
    scenarios_df = materialize(scenarios_df)
    incomplete_df = scenarios_df.where(col("n_missing") > 0).select(
        *DISTRICT_KEYS, "scenario", "n_missing"
    )
    if n_rejected := write_and_reload(incomplete_df, output).count():
        logger.warning(
            "Rejected %d incomplete scenarios, listed at %s", n_rejected, output
        )
    return regressors.predict_scenarios(scenarios_df).select(
        *DISTRICT_KEYS, "scenario", "date", "cases", "yhat"
    )


def district_forecast_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one row of forecast metrics and summary text per district, and write as JSON Lines."""
    measures = DEATHS_FROM_CASES_ROLES.measures
    series = load_district_series(spark, data_dir, measures)
    observed_series = series.withColumn(
        "points", filter_observed_points(series, measures)
    )
    summaries = outlook(observed_series, DEATHS_FROM_CASES_ROLES)
    is_ok = col("forecast_mean").isNotNull() & col("converged")
    failure_status = when(col("n_obs") < MIN_DATES_TO_FIT, "too_short").otherwise(
        "failed"
    )
    report = summaries.select(
        *DISTRICT_KEYS,
        "n_obs",
        when(is_ok, "ok").otherwise(failure_status).alias("status"),
        *[when(is_ok, col(name)).alias(name) for name in SUMMARY_COLUMNS],
        when(col("mean_change").isNotNull(), col("sentence")).alias("sentence"),
    )
    report = materialize(report)
    report.write.json(
        output or new_scratch_path(spark, "district-report"), ignoreNullFields=False
    )
    return report


def significant_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changepoints at which each district's fitted trend changes slope materially."""
    fitted = fit(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )
    return extract_slope_changes(fitted, DEATHS_ONLY_ROLES)


def flag_unusual_days(
    spark: SparkSession, data_dir: str, width: float = 0.95
) -> DataFrame:
    """Flag days with deaths outside the interval predicted from trend, seasonality and cases."""
    fitted = fit(
        load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    flagged_df = compare_with_interval(
        predict_interval(explode_points(fitted), width), "deaths", "flag", "normal"
    )
    return flagged_df.select(
        *DISTRICT_KEYS, "date", "deaths", *FORECAST_COLUMNS, "flag"
    )


def weekday_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a linear trend and day-of-week effects, which also suits short histories."""
    observed_df = get_observed_days(
        table(spark, data_dir, "district_days"), DEATHS_ONLY_ROLES
    )
    return trends.forecast_weekday_trend(observed_df, DEATHS_ONLY_ROLES)


def sparse_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend-only piecewise linear model with sparse changepoints for each district."""
    return trends.fit_sparse_trend(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )


def pooled_weekday_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate day-of-week factors per state by pooling its districts."""
    roles = DEATHS_ONLY_ROLES.per(*STATE)
    observed_df = get_observed_days(table(spark, data_dir, "district_days"), roles)
    return pooling.fit_weekday_factors(observed_df, roles, STATE)


def neural_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with trend and seasonality plus a neural network on lagged deaths and cases."""
    series = load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES)
    return neural.neural_forecast(series, DEATHS_FROM_CASES_ROLES)


def custom_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district using double exponential smoothing as a custom model."""
    model_fn = functools.partial(custom.double_smoothing, target="deaths")
    daily_df = table(spark, data_dir, "district_days")
    results = custom.apply_per_series(
        daily_df, DEATHS_ONLY_ROLES, model_fn, custom.SMOOTHING_SCHEMA
    )
    snapped_cols = {
        name: snap_to_zero(col(name)) for name in ("level", "slope", "forecast_mean")
    }
    return results.drop("error").withColumns(snapped_cols)


def refresh_changed_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_days: int = 28,
    buckets: int = DISTRICT_BUCKETS,
) -> DataFrame:
    """Store the forecasts as of ``new_days`` ago, then refit and upsert only changed districts."""
    daily_df = table(spark, data_dir, "district_days")
    target_table = StoredTable(
        spark,
        output or new_scratch_path(spark, "outlook"),
        hash_partition_expr(DISTRICT_KEYS, buckets),
    )

    def upsert_forecasts(snapshot_df: DataFrame) -> DataFrame:
        series = build_histories(snapshot_df, DEATHS_FROM_CASES_ROLES)
        return incremental.upsert_changed_summaries(
            target_table, series, DEATHS_FROM_CASES_ROLES
        )

    upsert_forecasts(
        daily_df.where(col("date") <= get_lookback_date(daily_df, new_days))
    )
    return upsert_forecasts(daily_df).select(
        *DISTRICT_KEYS, "action", "date", *MEAN_COLUMNS
    )


def resume_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Forecast the districts in ``parts`` partitions, stop after the first, then resume the rest.

    The default is at least three partitions, increasing with the number of districts relative
    to the cluster's parallelism.
    """
    if parts is None:
        count_expr = approx_count_distinct(*DISTRICT_KEYS)
        n_districts = table(spark, data_dir, "district_days").agg(count_expr).first()[0]
        parts = 3 + n_districts // (SERIES_PER_TASK * get_parallelism(spark))
    target_table = StoredTable(
        spark,
        output or new_scratch_path(spark, "forecasts"),
        hash_partition_expr(DISTRICT_KEYS, parts),
    )
    series = load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES)
    incremental.forecast_missing_partitions(
        target_table, series, DEATHS_FROM_CASES_ROLES, max_parts=1
    )
    incremental.forecast_missing_partitions(
        target_table, series, DEATHS_FROM_CASES_ROLES
    )
    return target_table.read()
