"""End-to-end pipeline from cumulative county counts to a forecast, backtest and summary per state."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit

from seriescast.filesystem import FileSystem
from seriescast.operators import charts, figures
from seriescast.operators.backtest import (
    DEFAULT_SCHEDULE,
    BacktestSchedule,
    backtest,
    compute_horizon_metrics,
)
from seriescast.operators.forecast import (
    MEAN_COLUMNS,
    SUMMARY_COLUMNS,
    sort_by_forecast_mean,
    summarize_overall,
    summarize_forecasts,
)
from seriescast.operators.keys import join_null_safe, below, semi_join
from seriescast.operators.models import (
    DEFAULT_SPEC,
    ModelSpec,
    fit_chained_models,
    extract_slope_changes,
)
from seriescast.operators.panel import compute_daily_totals, compute_updated_totals
from seriescast.operators.reports import get_latest_reports
from seriescast.operators.series import FORECAST_DAYS, MIN_DATES_TO_FIT, pack_series
from seriescast.plans.tables import COUNTY_KEYS, STATE, STATE_DEATHS_ROLES
from seriescast.sources.exports import ExportSource
from seriescast.sources.files import write_files, zip_files
from seriescast.sources.warehouse import WarehouseSource
from seriescast.workspace import materialize, materialize_for_join

FIGURE_KINDS = {"forecast": "forecast_fig", "metrics": "metrics_fig"}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StateForecast:
    """The results of forecasting each state's deaths from its cases.

    ``state_bound`` selects the states that sort strictly before it and ``state`` selects a single
    one. Both filter the source, so no models are fitted for other states. If ``reports`` is given,
    the latest reports are upserted into the source's counts. Shared intermediate results are
    computed lazily and materialized, so no model is ever fitted twice.
    """

    spark: SparkSession
    source: ExportSource | WarehouseSource
    state_bound: str | None = None
    state: str | None = None
    spec: ModelSpec = DEFAULT_SPEC
    schedule: BacktestSchedule = DEFAULT_SCHEDULE
    periods: int = FORECAST_DAYS
    reports: DataFrame | None = None
    y_label: str = STATE_DEATHS_ROLES.target

    @cached_property
    def series(self) -> DataFrame:
        """Daily new cases and deaths, packed into one row per state."""
        state_filter = below("state", self.state_bound)
        if self.state is not None:
            state_filter &= col("state") == self.state
        tables = self.source.load(self.spark, state_filter)
        if self.reports is None:
            daily_totals = compute_daily_totals(tables, COUNTY_KEYS, STATE)
        else:
            latest_reports = get_latest_reports(
                self.reports.where(state_filter), COUNTY_KEYS
            )
            daily_totals = compute_updated_totals(
                tables, latest_reports, COUNTY_KEYS, STATE
            )
        return materialize(pack_series(daily_totals, STATE))

    @cached_property
    def fitted(self) -> DataFrame:
        return materialize(
            fit_chained_models(self.series, STATE_DEATHS_ROLES, self.spec)
        )

    @cached_property
    def summaries(self) -> DataFrame:
        return materialize_for_join(
            summarize_forecasts(self.fitted, STATE_DEATHS_ROLES, self.periods)
        )

    @cached_property
    def backtest_points(self) -> DataFrame:
        points = backtest(self.series, STATE_DEATHS_ROLES, self.spec, self.schedule)
        return materialize(points.drop("model"))

    def outlook(self) -> DataFrame:
        """Return one summary row per state, sorted by ``forecast_mean`` ascending."""
        return sort_by_forecast_mean(self.summaries, STATE).select(
            *STATE, *SUMMARY_COLUMNS
        )

    def overall(self) -> DataFrame:
        """Return one row with the number of states, their last date, average means and change."""
        return summarize_overall(self.summaries, STATE_DEATHS_ROLES, "states")

    def log_overall(self) -> None:
        _log_run_summary(self.summaries)

    def rmse_by_horizon(self) -> DataFrame:
        return compute_horizon_metrics(self.backtest_points, STATE_DEATHS_ROLES)

    def forecast_chart(self) -> DataFrame:
        chart = charts.forecast_chart(
            self.fitted, self.summaries, STATE_DEATHS_ROLES, self.periods
        )
        return chart.withColumn("y_label", lit(self.y_label))

    def error_chart(self) -> DataFrame:
        return charts.error_chart(self.backtest_points, STATE_DEATHS_ROLES)

    def illustrated(self, changepoints: bool = False) -> DataFrame:
        """Return the summary rows with their forecast and error charts as base64 PNG.

        A state with too little history to backtest has only the forecast chart.
        """
        # Spark's estimates ignore the size of arrays and images, so these joins must not broadcast.
        chart = self.forecast_chart()
        if changepoints:
            slope_changes = extract_slope_changes(self.fitted, STATE_DEATHS_ROLES)
            chart = join_null_safe(chart, slope_changes.hint("merge"), [*STATE, "date"])
        forecast_figs = figures.plot_forecasts(chart, STATE, STATE_DEATHS_ROLES.target)
        error_figs = figures.plot_errors(self.error_chart(), STATE)
        df = join_null_safe(
            self.summaries.select(*STATE, *SUMMARY_COLUMNS),
            forecast_figs.hint("merge"),
            STATE,
        )
        return join_null_safe(df, error_figs.hint("merge"), STATE)


def run_forecast(
    spark: SparkSession,
    source: ExportSource | WarehouseSource,
    output: str,
    state_bound: str | None = None,
    compression: str | None = None,
    draw: bool = False,
    changepoints: bool = False,
    **forecast_options,
) -> DataFrame:
    """Forecast and backtest the states, export the results, and return the sorted summary rows.

    ``output`` must be a new or empty directory. Writes ``forecast_chart``, ``error_chart`` and
    ``rmse_by_horizon`` as Parquet, and ``sentences`` and ``summary`` as JSON lines, with ``summary``
    written last. With ``draw``, also writes the chart images to ``figures`` and zips them into
    ``archives``. ``forecast_options`` are passed to ``StateForecast``.
    """
    _require_empty_output(spark, output)
    run = StateForecast(spark, source, state_bound, **forecast_options)
    run.forecast_chart().write.parquet(f"{output}/forecast_chart")
    run.error_chart().write.parquet(f"{output}/error_chart")
    run.rmse_by_horizon().write.parquet(f"{output}/rmse_by_horizon")
    if draw:
        images = figures.decode_figures(
            run.illustrated(changepoints), "state", FIGURE_KINDS
        )
        images = materialize(images)
        write_files(images, f"{output}/figures")
        write_files(zip_files(images, "state"), f"{output}/archives")
    run.summaries.select(*STATE, "sentence").write.json(f"{output}/sentences")
    run.outlook().write.json(
        f"{output}/summary", compression=compression, ignoreNullFields=False
    )
    run.log_overall()
    return run.outlook()


def publish(run: StateForecast, output: str, changepoints: bool = False) -> DataFrame:
    """Publish the results of every state that has a forecast, and return the summary rows.

    ``output`` must be a new or empty directory. Writes the PNG files to ``figures``, then
    ``rmse_by_horizon`` as Parquet, and finally ``summary`` as JSON lines, sorted by
    ``forecast_mean`` ascending.
    """
    _require_empty_output(run.spark, output)
    summaries = run.summaries.where(col("n_obs") >= MIN_DATES_TO_FIT)
    state_figures = semi_join(run.illustrated(changepoints), summaries, STATE)
    write_files(
        figures.decode_figures(state_figures, "state", FIGURE_KINDS),
        f"{output}/figures",
    )
    run.rmse_by_horizon().write.parquet(f"{output}/rmse_by_horizon")
    total_deaths = aggregate(
        "points.deaths", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    totals = materialize_for_join(
        run.series.select(*STATE, total_deaths.alias("total_deaths"))
    )
    result = sort_by_forecast_mean(join_null_safe(summaries, totals, STATE), STATE)
    result = result.select(*STATE, "date", "total_deaths", *MEAN_COLUMNS, "sentence")
    result.write.json(f"{output}/summary", ignoreNullFields=False)
    _log_run_summary(summaries)
    return result


def _require_empty_output(spark: SparkSession, output: str) -> None:
    if FileSystem(spark, output).names(output):
        raise FileExistsError(f"The output folder {output} is not empty")


def _log_run_summary(summaries: DataFrame) -> None:
    logger.info(
        "%s",
        summarize_overall(summaries, STATE_DEATHS_ROLES, "states").first()["sentence"],
    )
    if n_unconverged := summaries.where(~col("converged")).count():
        logger.warning(
            "The fits of %d states ran out of steps before converging", n_unconverged
        )
