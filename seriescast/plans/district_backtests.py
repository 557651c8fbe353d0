"""Backtest the district forecasts and tune the models on the backtest error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from seriescast.operators import backtest, tuning
from seriescast.operators.charts import error_chart
from seriescast.operators.series import deduplicate_days, pack_series
from seriescast.plans.tables import (
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_ALL_ROLES,
    DEATHS_FROM_CASES_ROLES,
    DISTRICT_KEYS,
    load_district_histories,
    table,
)

PRIOR_SCALES = (0.005, 0.05, 0.5)


def backtest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's backtest cutoff dates with the train and test size of each fold."""
    folds = backtest.generate_folds(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES)
    )
    return folds.select(*DISTRICT_KEYS, "cutoff", "fold", "n_train", "n_test")


def backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test rows of every fold, for use with any model."""
    observed_df = table(spark, data_dir, "district_days").where(
        col("deaths").isNotNull()
    )
    series = pack_series(
        deduplicate_days(observed_df, DISTRICT_KEYS, DEATHS_FROM_CASES_ROLES.measures),
        DISTRICT_KEYS,
    )
    return backtest.explode_folds(backtest.generate_folds(series)).select(
        *DISTRICT_KEYS, "cutoff", "date", "role", "horizon", "deaths", "cases"
    )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit at every cutoff and return predicted and actual deaths for the next 180 days."""
    predictions = _backtest_points(spark, data_dir)
    return predictions.select(
        *DISTRICT_KEYS, "cutoff", "date", "horizon", "deaths", "yhat"
    )


def rmse_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backtest RMSE by forecast horizon for the model and a flat baseline."""
    return backtest.compute_horizon_metrics(
        _backtest_points(spark, data_dir), DEATHS_FROM_CASES_ROLES
    )


def error_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each district's backtest error chart."""
    return error_chart(_backtest_points(spark, data_dir), DEATHS_FROM_CASES_ROLES)


def baseline_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error curve of the weekly seasonal naive baseline, which a model should beat."""
    folds = backtest.generate_folds(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES)
    )
    return backtest.compute_error_curve(
        backtest.predict_seasonal_naive(folds, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )


def backtest_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the standard backtest understates error by using actual future cases."""
    series = load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES)
    return backtest.compare_chained_errors(series, DEATHS_FROM_CASES_ROLES)


def backtest_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample coverage of the 80% prediction interval by horizon month."""
    return backtest.compute_interval_coverage(
        load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )


def tune_changepoint_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each district's changepoint prior scale by backtesting the candidate values."""
    series = load_district_histories(spark, data_dir, DEATHS_ONLY_ROLES)
    return tuning.compare_prior_scales(series, DEATHS_ONLY_ROLES, PRIOR_SCALES)


def select_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regressors that improve each district's forecast using forward selection."""
    series = load_district_histories(spark, data_dir, DEATHS_FROM_ALL_ROLES)
    selection = tuning.forward_selection(series, DEATHS_FROM_ALL_ROLES)
    return selection.withColumn("chosen", array_join("chosen", ","))


def _backtest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    series = load_district_histories(spark, data_dir, DEATHS_FROM_CASES_ROLES)
    return backtest.backtest(series, DEATHS_FROM_CASES_ROLES)
