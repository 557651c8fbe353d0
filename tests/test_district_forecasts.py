import datetime
import json

import numpy as np
import pandas as pd
import pytest

from seriescast.operators.models import fit_models
from seriescast.operators.series import ColumnRoles, build_histories
from seriescast.operators.solver import NOISE_FLOOR
from seriescast.operators.tuning import forward_selection
from seriescast.plans import demand
from seriescast.plans import district_forecasts as jobs
from seriescast.plans.district_inputs_sql import CHANGEPOINT_GRID
from seriescast.plans.tables import (
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_ALL_ROLES,
    DEATHS_FROM_CASES_ROLES,
    load_district_histories,
)
from tests.helpers import (
    assert_plausible_forecast,
    load_district_history,
    run_sql,
    make_series_frame,
    to_pandas,
    to_spark,
    write_table,
)

KEY_COLUMNS = ["district_id", "date"]


def group_by_district(df, min_rows=1):
    return {
        key: group for key, group in df.groupby("district_id") if len(group) >= min_rows
    }


def to_epoch_days(dates):
    return np.array(list(dates), "datetime64[D]").astype(float)


def next_90_days(dates):
    return [max(dates) + datetime.timedelta(n) for n in range(1, 91)]


def hinges(dates, changepoints):
    days = to_epoch_days(dates)
    basis = np.maximum(
        days - to_epoch_days([min(dates), *changepoints])[:, None], 0
    ) / np.ptp(days)
    return np.vstack([np.ones(len(days)), basis])


def baseline_error(history):
    """Return the RMSE of a least-squares line, or the noise floor if the line fits exactly."""
    design = hinges(history["date"], []).T
    residuals = (
        history["deaths"]
        - design @ np.linalg.lstsq(design, history["deaths"].astype(float))[0]
    )
    return max(
        np.sqrt(np.mean(residuals**2)), NOISE_FLOOR * history["deaths"].abs().max()
    )


def assert_calendar(forecasts, histories):
    """Assert each district has finite predictions for its history dates plus 90 future days."""
    assert forecasts.keys() == histories.keys()
    for district, forecast_df in forecasts.items():
        dates = list(histories[district]["date"])
        assert list(forecast_df["date"]) == dates + next_90_days(dates)
        assert list(forecast_df["is_future"]) == [False] * len(dates) + [True] * 90
        assert np.isfinite(forecast_df["yhat"]).all()


def filter_long_nonconstant_series(df):
    observed = df.dropna(subset="deaths").groupby("district_id")
    return observed.filter(
        lambda group: len(group) >= 365 and group["deaths"].nunique() > 1
    )


def test_stored_parameters_reproduce_rmse(spark, any_dir, fits):
    models = to_pandas(jobs.fit_model_table(spark, any_dir))
    assert (
        fits.value
        == len(models)
        == load_district_history(any_dir)["district_id"].nunique()
    )
    histories = group_by_district(load_district_history(any_dir, "deaths"), 2)
    for model in models.itertuples():
        if model.district_id not in histories:
            assert (model.status, model.betas, model.changepoints) == (
                "too_short",
                None,
                None,
            )
            continue
        history = histories[model.district_id]
        features = [
            trig_fn(2 * np.pi * n * to_epoch_days(history["date"]) / period)
            for period, order in ((7, 3), (365.25, 10))
            for n in range(1, order + 1)
            for trig_fn in (np.sin, np.cos)
        ]
        trend = np.r_[model.m, model.k, model.deltas] @ hinges(
            history["date"], model.changepoints
        )
        residuals = history["deaths"] - model.y_scale * trend * (
            1 + model.betas @ features
        )
        assert model.status == (
            "fitted" if history["deaths"].nunique() > 1 else "constant"
        )
        assert model.rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-8)
        assert model.rmse <= baseline_error(history)


def test_stored_model_components_reconstruct_yhat(spark, any_dir):
    predictions = group_by_district(
        to_pandas(jobs.predict_from_stored_models(spark, any_dir), *KEY_COLUMNS)
    )
    histories = group_by_district(load_district_history(any_dir, "deaths"), 2)
    assert predictions.keys() == histories.keys()
    for district, df in predictions.items():
        assert len(df) == np.ptp(to_epoch_days(histories[district]["date"])) + 91
        assert df["is_future"].sum() == 90
        combined = df["trend"] * (1 + df["weekly"] + df["yearly"])
        np.testing.assert_allclose(df["yhat"], combined, atol=1e-9)
        np.testing.assert_allclose(
            np.convolve(df["weekly"], np.ones(7), "valid"), 0, atol=1e-9
        )
        assert np.count_nonzero(np.abs(np.diff(df["trend"], 2)) > 1e-9) <= 25


def test_forecast_includes_dates_with_missing_target(spark, any_dir):
    forecasts = group_by_district(
        to_pandas(jobs.forecast_series(spark, any_dir), *KEY_COLUMNS)
    )
    observed = group_by_district(load_district_history(any_dir, "deaths"), 2)
    full_histories = group_by_district(load_district_history(any_dir))
    assert_calendar(
        forecasts, {district: full_histories[district] for district in observed}
    )
    for district, forecast_df in forecasts.items():
        rmse = np.sqrt(((forecast_df["yhat"] - forecast_df["deaths"]) ** 2).mean())
        assert rmse <= baseline_error(observed[district])


def test_prediction_interval_coverage_is_about_80_percent(spark, any_dir):
    intervals = to_pandas(jobs.prediction_intervals(spark, any_dir), *KEY_COLUMNS)
    assert_calendar(
        group_by_district(intervals),
        group_by_district(load_district_history(any_dir, "deaths"), 2),
    )
    assert (
        intervals["yhat"]
        .between(intervals["yhat_lower"], intervals["yhat_upper"])
        .all()
    )
    in_sample = filter_long_nonconstant_series(intervals)
    assert (
        0.7
        < in_sample["deaths"]
        .between(in_sample["yhat_lower"], in_sample["yhat_upper"])
        .mean()
        < 0.9
    )


def test_anomaly_flags_match_interval_bounds_and_are_rare(spark, data_dir):
    df = to_pandas(jobs.flag_unusual_days(spark, data_dir))
    assert (df["flag"] == "high").equals(df["deaths"] > df["yhat_upper"] + 1e-6)
    assert (df["flag"] == "low").equals(df["deaths"] < df["yhat_lower"] - 1e-6)
    assert 0.01 < (filter_long_nonconstant_series(df)["flag"] != "normal").mean() < 0.1


def test_chained_forecast_uses_observed_cases_in_sample(spark, any_dir):
    forecasts = group_by_district(
        to_pandas(jobs.forecast_chained(spark, any_dir), *KEY_COLUMNS)
    )
    histories = group_by_district(load_district_history(any_dir, "deaths", "cases"), 2)
    assert_calendar(forecasts, histories)
    for district, forecast_df in forecasts.items():
        assert list(forecast_df["cases_used"][:-90]) == list(
            histories[district]["cases"]
        )
        assert np.isfinite(forecast_df["cases_used"]).all()


def test_each_regressor_is_forecast_from_its_own_history(spark, any_dir):
    forecasts = group_by_district(
        to_pandas(jobs.forecast_regressors(spark, any_dir), *KEY_COLUMNS)
    )
    within_tolerance = []
    for district, history in group_by_district(load_district_history(any_dir)).items():
        assert list(forecasts[district]["date"]) == next_90_days(history["date"])
        for name in ("cases", "temperature", "humidity", "vaccine_pct"):
            observed = history[name][np.isfinite(history[name])]
            predicted = forecasts[district][name]
            assert np.isfinite(predicted).sum() == (90 if len(observed) >= 2 else 0)
            if len(observed) >= 730:
                within_tolerance.append(
                    abs(predicted.mean() - observed.tail(90).mean())
                    <= 2 * observed.std()
                )
    assert np.mean(within_tolerance) > 0.9


def test_forecast_summary_with_all_regressors(spark, any_dir):
    summaries = to_pandas(jobs.forecast_with_extra_regressors(spark, any_dir))
    history = load_district_history(any_dir, *DEATHS_FROM_ALL_ROLES.measures)
    assert_plausible_forecast(summaries, history, "district_id")


def test_adding_regressors_lowers_rmse_for_most_districts(spark, data_dir):
    models = {
        "alone": DEATHS_ONLY_ROLES,
        "with_cases": DEATHS_FROM_CASES_ROLES,
        "with_all": DEATHS_FROM_ALL_ROLES,
    }
    series = load_district_histories(spark, data_dir, DEATHS_FROM_ALL_ROLES).where(
        "size(points) >= 365"
    )
    errors = to_pandas(
        fit_models(series, models).selectExpr(*[f"{m}.rmse AS {m}" for m in models])
    )
    errors = errors.query("alone > 0")
    assert (errors["with_cases"] < errors["alone"]).mean() > 0.9
    assert (errors["with_all"] < errors["with_cases"]).mean() > 0.9


def test_supports_arbitrary_regressor_names(spark, tmp_path):
    rng = np.random.default_rng(8)
    names = ["pm2.5", "baseline", "it's", "a`b c", "measure_0"]
    values = dict(zip(names, rng.normal(size=(len(names), 760))))
    y = 100 + 9 * values["it's"] + 6 * values["pm2.5"] + 3 * values["baseline"]
    df = make_series_frame(1, y + rng.normal(size=len(y)), **values)
    write_table(
        tmp_path,
        "district_days",
        df.rename(columns={"name": KEY_COLUMNS[0], "y": "deaths"}),
    )
    assert (
        jobs.forecast_with_extra_regressors(spark, str(tmp_path)).first()["rmse"] < 1.1
    )
    roles = ColumnRoles(("name",), "y", tuple(names))
    selection = forward_selection(
        build_histories(to_spark(spark, df), roles), roles, min_gain=0.1
    )
    assert selection.first()["chosen"] == ["it's", "pm2.5", "baseline"]


def test_non_convergence_is_reported_without_affecting_other_series(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("seriescast.operators.solver._MAX_STEPS", 1)
    df = pd.concat(
        [
            make_series_frame(1, np.abs(np.arange(-99, 99))),
            make_series_frame(2, [0] * 9),
        ]
    )
    df = df.rename(columns={"name": KEY_COLUMNS[0], "y": "deaths"}).assign(cases=1)
    input_dir = write_table(tmp_path, "district_days", df)
    for job, column, expected in [
        (jobs.fit_model_table, "status", ["not_converged", "constant"]),
        (jobs.district_forecast_report, "status", ["failed", "ok"]),
        (jobs.sparse_trend_fit, "objective", [None, 0]),
    ]:
        assert [
            row[column] for row in sorted(job(spark, input_dir).collect())
        ] == expected


def test_sparse_trend_detects_single_changepoint(spark, tmp_path):
    # With 95 days of history, every third day is a candidate changepoint.
    df = make_series_frame(1, np.abs(np.arange(95) - 48))
    write_table(
        tmp_path,
        "district_days",
        df.rename(columns={"name": KEY_COLUMNS[0], "y": "deaths"}),
    )
    assert jobs.sparse_trend_fit(spark, str(tmp_path)).first()["n_bends"] == 1


def test_report_lists_every_district_and_is_written_as_json_lines(
    spark, any_dir, tmp_path
):
    report = to_pandas(
        jobs.district_forecast_report(spark, any_dir, str(tmp_path / "report"))
    )
    assert sorted(report["district_id"]) == sorted(
        set(load_district_history(any_dir)["district_id"])
    )
    is_ok = report["status"] == "ok"
    history = load_district_history(any_dir, "deaths", "cases")
    assert_plausible_forecast(report[is_ok], history, "district_id")
    assert set(report["status"][~is_ok]) == {"too_short"}
    assert report.loc[~is_ok, "date":].isna().all(axis=None)
    assert report["sentence"].isna().equals(report["mean_change"].isna())
    for row in report.dropna().itertuples():
        assert row.sentence == (
            f"Forecast {100 * row.mean_change:,.1f}% change over next 90 days, "
            f"from {row.past_mean:,.1f} to {row.forecast_mean:,.1f}"
        )
    files = (tmp_path / "report").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    sentences = dict(zip(report["district_id"], report["sentence"]))
    assert {row["district_id"]: row["sentence"] for row in records} == sentences


def test_only_complete_scenarios_are_forecast(spark, any_dir, tmp_path, fits):
    rejected_path = str(tmp_path / "rejected")
    forecasts = to_pandas(
        jobs.forecast_scenarios(spark, any_dir, rejected_path), *KEY_COLUMNS, "cases"
    )
    histories = group_by_district(load_district_history(any_dir, "deaths", "cases"), 2)
    assert fits.value == len(histories)
    plans = run_sql(any_dir, "SELECT * FROM district_plans").to_pandas()
    complete, incomplete = {}, set()
    for (district, scenario), plan in plans.groupby(["district_id", "scenario"]):
        if district in histories:
            planned_dates = set(plan["date"][np.isfinite(plan["cases"])])
            if planned_dates.issuperset(next_90_days(histories[district]["date"])):
                complete[district, scenario] = 90
            else:
                incomplete.add((district, scenario))
    assert forecasts.groupby(["district_id", "scenario"]).size().to_dict() == complete
    assert {
        tuple(row[:2]) for row in spark.read.parquet(rejected_path).collect()
    } == incomplete
    diffs = (
        forecasts.groupby(KEY_COLUMNS)[["cases", "yhat"]].diff().query("cases > 0.01")
    )
    slopes = (diffs["yhat"] / diffs["cases"]).groupby(
        [forecasts[name] for name in KEY_COLUMNS]
    )
    np.testing.assert_allclose(slopes.min(), slopes.max(), atol=1e-8)


def test_forecast_increases_with_planned_cases(spark, data_dir):
    forecasts = to_pandas(
        jobs.forecast_scenarios(spark, data_dir), *KEY_COLUMNS, "cases"
    )
    diffs = (
        forecasts.groupby(KEY_COLUMNS)[["cases", "yhat"]].diff().query("cases > 0.01")
    )
    assert (diffs["yhat"] > 0).mean() > 0.8


def test_slopes_are_consistent_across_changepoints(spark, any_dir):
    changepoints = to_pandas(
        jobs.significant_changepoints(spark, any_dir), *KEY_COLUMNS
    )
    grid = run_sql(any_dir, f"{CHANGEPOINT_GRID} ORDER BY district_id, j").to_pandas()
    pd.testing.assert_frame_equal(changepoints[KEY_COLUMNS], grid[KEY_COLUMNS])
    assert changepoints["significant"].equals(changepoints["delta"].abs() >= 0.01)
    histories = group_by_district(load_district_history(any_dir, "deaths"))
    for district, group in group_by_district(changepoints).items():
        history = histories[district]
        slope_scale = np.ptp(to_epoch_days(history["date"])) / (
            history["deaths"].abs().max() or 1
        )
        expected_delta = (group["slope_after"] - group["slope_before"]) * slope_scale
        np.testing.assert_allclose(group["delta"], expected_delta, atol=1e-9)
        assert list(group["slope_after"][:-1]) == list(group["slope_before"][1:])


def test_sparse_trend_objective_matches_irls_reference(spark, any_dir):
    results = to_pandas(jobs.sparse_trend_fit(spark, any_dir)).set_index("district_id")
    grid = run_sql(any_dir, CHANGEPOINT_GRID).to_pandas()
    histories = group_by_district(load_district_history(any_dir, "deaths"), 2)
    assert set(results.index) == histories.keys()
    for district, history in histories.items():
        scale = history["deaths"].abs().max() or 1
        y = history["deaths"].to_numpy() / scale
        design = hinges(history["date"], grid["date"][grid["district_id"] == district])
        gram = 100 * design @ design.T
        moment = 100 * design @ y
        x = np.ones(len(design))
        for _ in range(3000):
            ridge = np.r_[0, 0, 2 / (np.abs(x[2:]) + 1e-12)]
            x = np.linalg.solve(gram + np.diag(ridge), moment)
        objective = 50 * np.sum((y - x @ design) ** 2) + 2 * np.abs(x[2:]).sum()
        result = results.loc[district]
        assert objective - 1e-3 < result["objective"] < objective + 1e-8
        assert result["objective"] == pytest.approx(
            50 * result["rss"] + 2 * result["total_bend"]
        )
        assert result["last_trend"] == pytest.approx(
            scale * x @ design[:, -1], abs=1e-3 * scale
        )


def test_supplier_forecast_zero_fills_days_without_shipments(spark, any_dir):
    shipments = run_sql(
        any_dir,
        """SELECT l_suppkey, l_shipdate::DATE AS date,
                  coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS quantity
           FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    calendar = pd.Index(
        pd.date_range(*shipments["date"].agg(["min", "max"])).date, name="date"
    )
    wide = shipments.pivot(
        index="date", columns="l_suppkey", values="quantity"
    ).reindex(calendar)
    history = wide.fillna(0).unstack().rename("quantity").reset_index()
    summaries = to_pandas(demand.supplier_demand_forecast(spark, any_dir))
    assert_plausible_forecast(summaries, history, "l_suppkey", "quantity")
