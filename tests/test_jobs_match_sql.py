"""Test that each job with an exact expected result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seriescast.plans import (
    county_panel,
    county_panel_sql,
    demand,
    demand_sql,
    district_backtests,
    district_backtests_sql,
    district_forecasts,
    district_forecasts_sql,
    district_inputs,
    district_inputs_sql,
    ingest,
    ingest_sql,
    report_feed,
    report_feed_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_JOB = {
    county_panel.build_panel_from_files: county_panel_sql.PANEL_FROM_FILES,
    county_panel.build_panel_from_warehouse: county_panel_sql.PANEL_FROM_WAREHOUSE,
    county_panel.build_daily_panel: county_panel_sql.DAILY_PANEL,
    county_panel.build_state_history: county_panel_sql.STATE_HISTORY,
    county_panel.audit_measure_join: county_panel_sql.JOIN_KEY_ISSUES,
    county_panel.store_panel_by_state: county_panel_sql.STATE_CHECK_TOTALS,
    county_panel.upsert_reports_into_panel: county_panel_sql.PANEL_WITH_REPORTS,
    ingest.load_counts_long: ingest_sql.LONG_COUNTS,
    ingest.unpivot_date_columns: ingest_sql.LONG_WAREHOUSE_COUNTS,
    ingest.validate_count_lines: ingest_sql.LINE_STATUSES,
    ingest.header_calendar: ingest_sql.HEADER_CALENDAR,
    ingest.compare_files_with_warehouse: ingest_sql.REVISED_COUNTS,
    ingest.count_distinct_keys: ingest_sql.KEY_COUNTS,
    ingest.read_connector_files: ingest_sql.SINGLE_LINE_SETTINGS,
    report_feed.audit_cumulative_counts: report_feed_sql.COUNT_AUDIT,
    report_feed.report_epoch_days: report_feed_sql.REPORT_DELAYS,
    district_inputs.series_coverage: district_inputs_sql.COVERAGE,
    district_inputs.series_tail: district_inputs_sql.TAIL,
    district_inputs.recent_period_change: district_inputs_sql.PERIOD_CHANGE,
    district_inputs.future_calendar: district_inputs_sql.CALENDAR,
    district_inputs.future_regressor_frame: district_inputs_sql.REGRESSOR_FRAME,
    district_inputs.missing_future_regressors: district_inputs_sql.PLAN_GAPS,
    district_inputs.scale_series: district_inputs_sql.SCALED_SERIES,
    district_inputs.changepoint_grid: district_inputs_sql.CHANGEPOINT_GRID,
    district_inputs.seasonal_features: district_inputs_sql.SEASONAL_TERMS,
    district_inputs.standardize_regressors: district_inputs_sql.STANDARDIZED_REGRESSORS,
    district_forecasts.weekday_trend_forecast: district_forecasts_sql.WEEKDAY_TREND,
    district_forecasts.custom_model_per_series: district_forecasts_sql.DOUBLE_SMOOTHING,
    district_backtests.backtest_cutoffs: district_backtests_sql.CUTOFFS,
    district_backtests.backtest_splits: district_backtests_sql.FOLD_ROWS,
    district_backtests.baseline_error_curve: district_backtests_sql.SEASONAL_NAIVE_ERROR_CURVE,
    demand.region_order_outlook: demand_sql.REGION_FORECAST,
    streams.stream_count_files: streams_sql.VALID_COUNT_PAIRS,
    streams.stream_latest_counts: streams_sql.LATEST_COUNTS,
    streams.stream_daily_increments: streams_sql.REPORTED_INCREMENTS,
    streams.stream_state_history: streams_sql.REPORTED_STATE_HISTORY,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, awkward_dir, job):
    # Running both datasets in parallel also checks that concurrent runs of a job are isolated.
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda input_dir: job(spark, input_dir).toArrow(), [data_dir, awkward_dir]
        )
    assert_same_rows(next(results), run_sql(data_dir, SQL_BY_JOB[job]))
    assert_same_rows(next(results), run_sql(awkward_dir, SQL_BY_JOB[job]))
