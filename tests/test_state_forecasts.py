import gzip
import json
import logging

import numpy as np
import pandas as pd
import pytest

from seriescast.plans import state_forecasts as jobs
from seriescast.plans.county_panel_sql import (
    DAILY_PANEL,
    PANEL_FROM_FILES,
    PANEL_WITH_REPORTS,
    STATE_HISTORY,
)
from seriescast.plans.run import run_forecast
from seriescast.plans.streams_sql import REPORTED_STATE_HISTORY
from seriescast.plans.tables import COUNTY_KEYS, get_warehouse_source
from seriescast.plans.tables_sql import daily_increments_sql
from tests.helpers import assert_plausible_forecast, run_sql, to_pandas


def query_daily_deaths(data_dir, panel_sql, keys):
    sql = f"SELECT {keys}, date, sum(daily_deaths)::BIGINT AS deaths FROM {panel_sql} GROUP BY ALL"
    return run_sql(data_dir, f"{sql} ORDER BY ALL").to_pandas()


@pytest.fixture(scope="module")
def history(data_dir):
    return run_sql(data_dir, f"{STATE_HISTORY} ORDER BY state, date").to_pandas()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("forecasts")


@pytest.fixture(scope="module")
def outlook(spark, data_dir, output):
    return to_pandas(
        run_forecast(
            spark, get_warehouse_source(data_dir), str(output), compression="gzip"
        )
    )


def test_run_summarizes_every_state_sorted_by_forecast_mean(outlook, history):
    assert_plausible_forecast(outlook, history, "state")
    assert outlook["forecast_mean"].is_monotonic_increasing


def test_run_exports_summary_charts_and_backtest(outlook, output, history):
    files = sorted((output / "summary").glob("*.json.gz"))
    lines = b"".join(gzip.decompress(file.read_bytes()) for file in files).splitlines()
    written_summary = pd.DataFrame(map(json.loads, lines))
    pd.testing.assert_frame_equal(written_summary, outlook.astype({"date": str}))
    n_states = len(outlook)
    n_folds = (history["date"].nunique() - 721) // 90 + 1
    assert (
        len(pd.read_parquet(output / "forecast_chart")) == len(history) + 90 * n_states
    )
    assert len(pd.read_parquet(output / "error_chart")) == 180 * n_folds * n_states
    assert len(pd.read_parquet(output / "rmse_by_horizon")) == 180 * n_states
    files = (output / "sentences").glob("*.json")
    sentence_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(row["state"] for row in sentence_rows) == sorted(outlook["state"])
    assert all(row["sentence"].startswith("Forecast ") for row in sentence_rows)


def test_published_forecasts_include_latest_reports(
    spark, any_dir, tmp_path, fits, caplog
):
    with caplog.at_level(logging.INFO, "seriescast"):
        published_df = jobs.publish_current_forecasts(
            spark, any_dir, str(tmp_path), "lost", True
        )
    summary = to_pandas(published_df)
    history = query_daily_deaths(
        any_dir, daily_increments_sql(f"({PANEL_WITH_REPORTS})"), "state"
    )
    assert_plausible_forecast(summary, history, "state")
    by_state = history.groupby("state")
    assert list(summary["total_deaths"]) == list(
        by_state["deaths"].sum()[summary["state"]]
    )
    span_days = by_state["date"].apply(lambda dates: (max(dates) - min(dates)).days)
    n_folds = np.maximum((span_days - 720) // 90 + 1, 0)
    assert fits.value == (2 + n_folds).sum()
    assert len(list((tmp_path / "figures").iterdir())) == len(
        summary
    ) + np.count_nonzero(n_folds)
    files = sorted((tmp_path / "summary").glob("*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    pd.testing.assert_frame_equal(pd.DataFrame(records), summary.astype({"date": str}))
    assert summary["forecast_mean"].is_monotonic_increasing
    assert f"Averages for {len(summary)} states" in caplog.text


def test_run_does_not_overwrite_existing_output(spark, data_dir, outlook, output):
    with pytest.raises(FileExistsError):
        jobs.run_forecast_from_warehouse(spark, data_dir, str(output))


def test_run_from_files_fits_each_model_once_and_logs_summary(
    spark, any_dir, fits, caplog
):
    with caplog.at_level(logging.INFO, "seriescast"):
        summary = to_pandas(jobs.run_forecast_from_files(spark, any_dir))
    history = query_daily_deaths(
        any_dir, daily_increments_sql(f"({PANEL_FROM_FILES})"), "state"
    )
    assert_plausible_forecast(summary, history, "state")
    n_folds = max((history["date"].nunique() - 721) // 90 + 1, 0)
    assert fits.value == len(summary) * (2 + n_folds)
    assert (
        f"for {len(summary)} states with last update at {max(history['date'])}"
        in caplog.text
    )


def test_filtered_run_fits_only_states_below_upper_bound(spark, awkward_dir, fits):
    states = {
        row["state"]
        for row in jobs.run_forecast_below_state(spark, awkward_dir).collect()
    }
    panel_states = set(run_sql(awkward_dir, PANEL_FROM_FILES)["state"].to_pylist())
    assert states == {state for state in panel_states if state < "AM"} < panel_states
    assert fits.value == 2 * len(states)


def test_single_state_forecast_matches_full_run(
    spark, data_dir, outlook, fits, tmp_path
):
    state_summary = to_pandas(
        jobs.forecast_one_state(spark, data_dir, str(tmp_path / "errors"))
    )
    assert state_summary.equals(
        outlook[outlook["state"] == "AL"].reset_index(drop=True)
    )
    errors = pd.read_parquet(tmp_path / "errors")
    assert sorted(errors["horizon"]) == list(range(1, 181))
    assert fits.value == 2 + errors["n_points"].max()


def test_ranking_is_sorted_and_fits_each_model_once(spark, data_dir, outlook, fits):
    lowest = to_pandas(jobs.lowest_state_forecasts(spark, data_dir, count=5))
    assert list(lowest.pop("place")) == [1, 2, 3, 4, 5]
    assert lowest.equals(outlook.head(5).drop(columns="mean_change"))
    assert fits.value == 2 * len(outlook)


def test_overall_summary_averages_across_states(spark, data_dir, outlook, caplog):
    with caplog.at_level(logging.INFO, "seriescast"):
        row = jobs.summarize_state_forecasts(spark, data_dir).first()
    means = outlook[["actual_mean", "past_mean", "forecast_mean"]].mean()
    assert row[:2] == (len(outlook), outlook["date"].max())
    assert row[2:5] == pytest.approx(tuple(means))
    assert row["sentence"] in caplog.messages


def test_chart_data_has_observations_prediction_interval_and_title(
    spark, data_dir, outlook, history
):
    chart = to_pandas(jobs.forecast_chart_data(spark, data_dir), "state", "date")
    observed = chart.dropna(subset="deaths")
    assert list(observed["deaths"]) == list(history["deaths"])
    assert (
        0.7
        < observed["deaths"]
        .between(observed["yhat_lower"], observed["yhat_upper"])
        .mean()
        < 0.95
    )
    for row in outlook.itertuples():
        state_chart = chart[chart["state"] == row.state]
        pct_change = f"{100 * row.mean_change:,.1f}" if row.past_mean else "n/a"
        assert state_chart["yhat"].tail(90).mean() == pytest.approx(row.forecast_mean)
        assert set(state_chart["title"]) == {
            f"{row.state}\nForecast {pct_change}% change over next 90 days, "
            f"from {row.past_mean:,.1f} to {row.forecast_mean:,.1f}"
        }


def test_components_reconstruct_charted_forecast(spark, data_dir, outlook, output):
    components = to_pandas(
        jobs.explain_state_forecasts(spark, data_dir), "state", "date"
    )
    chart = pd.read_parquet(output / "forecast_chart").sort_values(["state", "date"])
    reconstructed = components["trend"] * (
        1 + components["weekly"] + components["yearly"] + components["cases_effect"]
    )
    np.testing.assert_allclose(reconstructed, chart["yhat"], atol=1e-9)


def test_most_state_backtests_beat_constant_baseline(spark, data_dir):
    errors = to_pandas(jobs.state_backtest_errors(spark, data_dir))
    assert (errors["rmse"] <= errors["baseline_rmse"]).mean() > 0.5


def test_every_county_is_forecast(spark, any_dir):
    history = query_daily_deaths(any_dir, f"({DAILY_PANEL})", ", ".join(COUNTY_KEYS))
    summary = to_pandas(jobs.forecast_all_counties(spark, any_dir))
    assert_plausible_forecast(summary, history, list(COUNTY_KEYS))


def test_county_forecasts_approximately_sum_to_state_forecast(spark, data_dir, history):
    comparison = to_pandas(jobs.compare_county_and_state_forecasts(spark, data_dir))
    assert comparison["gap"].equals(
        comparison["county_yhat"] - comparison["state_yhat"]
    )
    by_state = comparison.groupby("state")
    n_counties = (
        run_sql(data_dir, DAILY_PANEL)
        .to_pandas()
        .groupby("state")[COUNTY_KEYS[1]]
        .nunique()
    )
    assert set(by_state.size()) == {90}
    assert by_state["n_counties"].max().to_dict() == n_counties.to_dict()
    mean_abs_gaps = by_state["gap"].apply(lambda gap: gap.abs().mean())
    assert (mean_abs_gaps[n_counties == 1] == 0).all()
    assert (mean_abs_gaps <= history.groupby("state")["deaths"].std()).mean() > 0.9


def test_forecasts_are_scored_on_reported_days(spark, data_dir, history):
    scores = to_pandas(
        jobs.score_forecasts_on_reports(spark, data_dir), "state", "date"
    )
    reported = run_sql(
        data_dir, f"{REPORTED_STATE_HISTORY} ORDER BY state, date"
    ).to_pandas()
    reported["horizon"] = [
        (date - history["date"].iloc[-1]).days for date in reported["date"]
    ]
    expected = reported[reported["state"].isin(history["state"])].query(
        "1 <= horizon <= 90"
    )
    for column in ("state", "date", "horizon", "deaths"):
        assert list(scores[column]) == list(expected[column])
    assert scores["error"].equals(scores["yhat"] - scores["deaths"])
    mae = scores["error"].abs().groupby(scores["state"]).mean()
    assert (
        mae <= 2 * history.groupby("state")["deaths"].std()[mae.index]
    ).mean() > 0.75
