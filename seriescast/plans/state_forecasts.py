"""Forecast deaths per state, and per county, from the cumulative county counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from seriescast.operators import forecast
from seriescast.operators.figures import export_figures
from seriescast.operators.forecast import MEAN_COLUMNS, SUMMARY_COLUMNS
from seriescast.operators.models import fit
from seriescast.operators.panel import build_daily_series, compute_daily_totals
from seriescast.operators.predict import predict_components
from seriescast.operators.reports import sum_increments, with_increments
from seriescast.operators.series import pack_series
from seriescast.plans.run import FIGURE_KINDS, StateForecast, publish, run_forecast
from seriescast.plans.tables import (
    COUNTY_KEYS,
    COUNTY_DEATHS_ROLES,
    STATE,
    restore_exports,
    table,
    table_path,
    get_warehouse_source,
    load_latest_reports,
)
from seriescast.sources.warehouse import Query, load_table
from seriescast.workspace import new_scratch_path


def run_forecast_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast, backtest and export every state from the JSON-lines exports."""
    source = restore_exports(spark, data_dir)
    return run_forecast(spark, source, output or new_scratch_path(spark, "forecasts"))


def run_forecast_from_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast, backtest and export every state from the wide tables."""
    return run_forecast(
        spark,
        get_warehouse_source(data_dir),
        output or new_scratch_path(spark, "forecasts"),
    )


def publish_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    y_label: str = "deaths",
    changepoints: bool = False,
) -> DataFrame:
    """Merge the reports into the warehouse counts, and publish each state's summary and charts."""
    escaped_path = table_path(data_dir, "county_reports").replace("`", "``")
    reports = load_table(spark, Query(f"SELECT * FROM parquet.`{escaped_path}`"))
    run = StateForecast(
        spark, get_warehouse_source(data_dir), reports=reports, y_label=y_label
    )
    return publish(run, output or new_scratch_path(spark, "publication"), changepoints)


def run_forecast_below_state(
    spark: SparkSession, data_dir: str, state_bound: str | None = "AM"
) -> DataFrame:
    """Run a trial forecast from the exports for the states that sort before ``state_bound``."""
    run = StateForecast(spark, restore_exports(spark, data_dir), state_bound)
    run.log_overall()
    return run.outlook()


def forecast_one_state(
    spark: SparkSession, data_dir: str, output: str | None = None, state: str = "AL"
) -> DataFrame:
    """Forecast one state as a spot check, and write its backtest error by horizon to ``output``."""
    run = StateForecast(spark, get_warehouse_source(data_dir), state=state)
    run.rmse_by_horizon().write.parquet(
        output or new_scratch_path(spark, "rmse-by-horizon")
    )
    return run.outlook()


def summarize_state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all state forecasts into one row, and log its summary sentence."""
    run = StateForecast(spark, get_warehouse_source(data_dir))
    run.log_overall()
    return run.overall()


def lowest_state_forecasts(
    spark: SparkSession, data_dir: str, count: int = 60
) -> DataFrame:
    """Return the ``count`` states with the lowest forecast deaths, with their rank."""
    summaries = StateForecast(spark, get_warehouse_source(data_dir)).summaries
    ranked = forecast.get_lowest_forecasts(summaries, STATE, count)
    return ranked.select("place", *STATE, "date", *MEAN_COLUMNS)


def state_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's backtest error by forecast horizon, alongside a flat baseline."""
    return StateForecast(spark, get_warehouse_source(data_dir)).rmse_by_horizon()


def explain_state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's fitted and forecast deaths into trend, seasonality and the effect of cases."""
    prediction_frame = forecast.build_prediction_frame(
        StateForecast(spark, get_warehouse_source(data_dir)).fitted
    )
    components = ["trend", "weekly", "yearly", "cases_effect", "yhat"]
    return predict_components(prediction_frame).select(
        *STATE, "date", "is_future", "cases", *components
    )


def forecast_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data plotted in each state's forecast chart."""
    return StateForecast(spark, get_warehouse_source(data_dir)).forecast_chart()


def draw_state_figures(
    spark: SparkSession, data_dir: str, changepoints: bool = False
) -> DataFrame:
    """Return each state's summary row with its forecast chart and error chart as base64 PNG."""
    return StateForecast(spark, get_warehouse_source(data_dir)).illustrated(
        changepoints
    )


def export_state_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each state's latest pair of stored images as PNG files."""
    output_dir = output or new_scratch_path(spark, "figures")
    return export_figures(
        _get_latest_figures(spark, data_dir), "state", FIGURE_KINDS, output_dir
    )


def forecast_all_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's deaths from its cases, for local planning."""
    series = build_daily_series(get_warehouse_source(data_dir).load(spark), COUNTY_KEYS)
    return forecast.outlook(series, COUNTY_DEATHS_ROLES).select(
        *COUNTY_KEYS, *SUMMARY_COLUMNS
    )


def compare_county_and_state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state-level forecast with the sum of that state's county forecasts."""
    tables = get_warehouse_source(data_dir).load(spark)
    state_series = pack_series(compute_daily_totals(tables, COUNTY_KEYS, STATE), STATE)
    # Joined county rows never have a null FIPS code, so a null identifies the state-level series.
    series = build_daily_series(tables, COUNTY_KEYS).unionByName(
        state_series, allowMissingColumns=True
    )
    is_state = col("county_fips_code").isNull()
    yhat = col("yhat")
    return (
        forecast.forecast_ahead(fit(series, COUNTY_DEATHS_ROLES.alone("deaths")))
        .groupBy(*STATE, "date")
        .agg(
            F.count("county_fips_code").alias("n_counties"),
            F.sum(when(is_state, yhat)).alias("state_yhat"),
            F.sum(when(~is_state, yhat)).alias("county_yhat"),
        )
        .withColumn("gap", col("county_yhat") - col("state_yhat"))
    )


def score_forecasts_on_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the state forecasts against the actuals since reported for the forecast dates."""
    predictions = forecast.forecast_ahead(
        StateForecast(spark, get_warehouse_source(data_dir)).fitted
    )
    increments = with_increments(
        load_latest_reports(spark, data_dir), COUNTY_KEYS, ["deaths"]
    )
    return (
        predictions.select(*STATE, "date", "horizon", "yhat")
        .join(
            sum_increments(increments, STATE, ["deaths"]).hint("merge"),
            [*STATE, "date"],
        )
        .select(*STATE, "date", "horizon", "deaths", "yhat")
        .withColumn("error", col("yhat") - col("deaths"))
    )


def _get_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_images = max_by(struct(*FIGURE_KINDS.values()), "figure_id").alias("images")
    state_figures = table(spark, data_dir, "state_figures").where(col("state") != "")
    return state_figures.groupBy(*STATE).agg(latest_images).select(*STATE, "images.*")
