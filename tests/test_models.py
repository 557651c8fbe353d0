"""Test that the model recovers synthetic signals and that predictions match the solver's fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, expr, rand, sqrt

from seriescast.functions.features import Seasonality
from seriescast.operators.forecast import (
    forecast,
    build_model_calendar,
    outlook,
    summarize_overall,
)
from seriescast.operators.models import (
    ModelSpec,
    fit,
    fit_chained_models,
    extract_slope_changes,
    get_model_spec,
)
from seriescast.operators.predict import predict, predict_interval, predict_components
from seriescast.operators.regressors import (
    join_scenario_plans,
    find_plan_gaps,
    predict_scenarios,
)
from seriescast.operators.series import (
    ColumnRoles,
    extend,
    build_histories,
    explode_points,
)
from tests.helpers import day, physical_plan, make_series_frame, to_pandas, to_spark

TARGET_ONLY_ROLES = ColumnRoles(("name",), "y")
REGRESSOR_ROLES = ColumnRoles(("name",), "y", ("x",))

HISTORY_DAYS = 1096
DAYS = np.arange(HISTORY_DAYS + 90)
RNG = np.random.default_rng(1)
REGRESSOR_VALUES = RNG.normal(size=len(DAYS))
SEASONAL_FACTORS = (
    1 + 0.2 * np.sin(2 * np.pi * DAYS / 7) + 0.3 * np.cos(2 * np.pi * DAYS / 365.25)
)
GROUND_TRUTH = {
    "line": 10 + 0.5 * DAYS,
    "kink": 100 + 0.2 * DAYS + 0.8 * np.maximum(DAYS - 490, 0),
    "seasonal": (100 + 0.1 * DAYS) * SEASONAL_FACTORS,
    "rounded": np.round((100 + 0.1 * DAYS) * SEASONAL_FACTORS),
    "driven": (100 + 0.1 * DAYS) * (1 + 0.05 * REGRESSOR_VALUES),
    "noisy": (100 + 0.1 * DAYS) * SEASONAL_FACTORS + RNG.normal(0, 5, len(DAYS)),
    "constant": np.full(len(DAYS), -7.0),
    "zero": np.zeros(len(DAYS)),
}


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark(
        spark,
        *[
            make_series_frame(name, y[:HISTORY_DAYS], x=REGRESSOR_VALUES[:HISTORY_DAYS])
            for name, y in GROUND_TRUTH.items()
        ],
    )


@pytest.fixture(scope="module")
def banded(rows):
    predictions = predict_interval(
        extend(fit(build_histories(rows, TARGET_ONLY_ROLES), TARGET_ONLY_ROLES))
    ).drop("model")
    return dict(list(to_pandas(predictions, "date").groupby("name")))


def max_relative_forecast_error(predictions, name):
    return np.abs(
        predictions["yhat"].to_numpy()[-90:] / GROUND_TRUTH[name][HISTORY_DAYS:] - 1
    ).max()


@pytest.mark.parametrize(
    ("name", "tolerance"),
    [("line", 1e-3), ("kink", 0.01), ("seasonal", 1e-3), ("rounded", 0.01)],
)
def test_extrapolates_noiseless_series(banded, name, tolerance):
    assert max_relative_forecast_error(banded[name], name) < tolerance


@pytest.mark.parametrize("name", ["constant", "zero"])
def test_constant_series_are_forecast_exactly(banded, name):
    assert list(banded[name]["yhat"]) == list(GROUND_TRUTH[name])


def test_interval_has_nominal_coverage_and_widens_with_horizon(banded):
    past = banded["noisy"][:HISTORY_DAYS]
    future = banded["kink"][HISTORY_DAYS:]
    assert (
        0.75 < past["y"].between(past["yhat_lower"], past["yhat_upper"]).mean() < 0.85
    )
    assert (np.diff((future["yhat_upper"] - future["yhat_lower"])[::7]) > 0).all()


def test_interval_width_matches_simulated_slope_changes(rows, banded):
    model = fit(
        build_histories(rows.where("name = 'kink'"), TARGET_ONLY_ROLES),
        TARGET_ONLY_ROLES,
    ).first()["model"]
    rng = np.random.default_rng(2)
    scaled_horizon = 90 / (HISTORY_DAYS - 1)
    sample_shape = (40_000, 200)
    is_changepoint = (
        rng.random(sample_shape)
        < len(model["deltas"]) * scaled_horizon / sample_shape[1]
    )
    deltas = rng.laplace(0, np.abs(model["deltas"]).mean(), sample_shape)
    drift = (is_changepoint * deltas) @ np.linspace(0, scaled_horizon, sample_shape[1])
    last_row = banded["kink"].iloc[-1]
    expected = 1.2816 * model["y_scale"] * np.hypot(drift.std(), model["sigma"])
    assert last_row["yhat_upper"] - last_row["yhat"] == pytest.approx(
        expected, rel=0.03
    )


def test_largest_slope_change_is_near_true_changepoint(rows):
    changepoints = to_pandas(
        extract_slope_changes(
            fit(build_histories(rows, TARGET_ONLY_ROLES), TARGET_ONLY_ROLES),
            TARGET_ONLY_ROLES,
        ),
        "date",
    )
    kink_df = changepoints[changepoints["name"] == "kink"]
    assert abs((kink_df.loc[kink_df["delta"].idxmax(), "date"] - day(490)).days) <= 36
    assert kink_df["slope_before"].iloc[0] == pytest.approx(0.2, abs=0.01)
    assert kink_df["slope_after"].iloc[-1] == pytest.approx(1.0, abs=0.01)
    assert not changepoints[changepoints["name"].isin(["line", "constant"])][
        "significant"
    ].any()


def test_known_future_regressors_reduce_forecast_error(spark, rows, banded):
    models = fit(
        build_histories(rows.where("name = 'driven'"), REGRESSOR_ROLES), REGRESSOR_ROLES
    ).drop("points")
    plan = make_series_frame(
        "driven", DAYS, x=REGRESSOR_VALUES, scenario="known"
    ).sample(frac=1, random_state=0)
    predictions = predict_scenarios(
        join_scenario_plans(models, to_spark(spark, plan), REGRESSOR_ROLES)
    ).drop("model")
    assert max_relative_forecast_error(to_pandas(predictions, "date"), "driven") < 0.01
    assert max_relative_forecast_error(banded["driven"], "driven") > 0.05


def test_rejects_plans_with_missing_regressor_column(rows):
    with pytest.raises(ValueError, match="plans have no column for: x"):
        find_plan_gaps(rows, rows.withColumnRenamed("x", "scenario"), REGRESSOR_ROLES)


def test_additive_mode_underfits_multiplicative_seasonality(rows):
    series = build_histories(rows.where("name = 'seasonal'"), TARGET_ONLY_ROLES)
    additive = forecast(
        fit(series, TARGET_ONLY_ROLES, ModelSpec(multiplicative=False))
    ).drop("model")
    assert max_relative_forecast_error(to_pandas(additive, "date"), "seasonal") > 0.02


@pytest.mark.parametrize(
    "spec",
    [
        ModelSpec(),
        ModelSpec(multiplicative=False, changepoint_count=32),
        ModelSpec(seasonalities=(), changepoint_count=0),
        ModelSpec(
            seasonalities=(Seasonality("monthly", 30.5, 2),), changepoint_count=1
        ),
    ],
)
def test_column_expressions_reproduce_solver_rmse(rows, spec):
    fitted = fit(build_histories(rows, REGRESSOR_ROLES), REGRESSOR_ROLES, spec)
    predictions = predict(predict_components(explode_points(fitted)), output="direct")
    rmse_exprs = [sqrt(avg((col(name) - col("y")) ** 2)) for name in ("yhat", "direct")]
    assert get_model_spec(predictions) == (spec, ("x",))
    for _, solver_rmse, *sql_rmses in (
        predictions.groupBy("name", "model.rmse").agg(*rmse_exprs).collect()
    ):
        assert sql_rmses == pytest.approx([solver_rmse] * 2, abs=1e-9)


def test_stored_models_predict_without_python_udfs(spark, rows, banded, tmp_path):
    fit(build_histories(rows, TARGET_ONLY_ROLES), TARGET_ONLY_ROLES).drop(
        "points"
    ).write.parquet(str(tmp_path / "models"))
    predictions = predict(
        build_model_calendar(spark.read.parquet(str(tmp_path / "models")))
    )
    assert "Python" not in physical_plan(predictions)
    noisy_df = to_pandas(predictions.where("name = 'noisy'").drop("model"), "date")
    np.testing.assert_allclose(noisy_df["yhat"], banded["noisy"]["yhat"])


def test_forecast_is_invariant_to_row_order_duplicates_and_other_series(rows):
    noisy_df = rows.where("name = 'noisy'")
    shuffled_df = (
        noisy_df.union(noisy_df.sample(0.3, seed=1)).orderBy(rand(2)).repartition(5)
    )
    expected_df = outlook(
        build_histories(rows, REGRESSOR_ROLES), REGRESSOR_ROLES
    ).where("name = 'noisy'")
    assert (
        outlook(
            build_histories(shuffled_df, REGRESSOR_ROLES), REGRESSOR_ROLES
        ).collect()
        == expected_df.collect()
    )


def test_scaling_the_target_scales_the_forecast(spark, banded):
    scaled = build_histories(
        to_spark(
            spark, make_series_frame("a", 1e6 * GROUND_TRUTH["noisy"][:HISTORY_DAYS])
        ),
        TARGET_ONLY_ROLES,
    )
    predictions = to_pandas(
        forecast(fit(scaled, TARGET_ONLY_ROLES)).drop("model"), "date"
    )
    np.testing.assert_allclose(
        predictions["yhat"], 1e6 * banded["noisy"]["yhat"], rtol=1e-7
    )


def test_fit_failures_are_isolated_per_series(spark):
    rows = to_spark(
        spark,
        make_series_frame("one date", [3], x=1.0),
        make_series_frame("overflows", [1, 2, 4], x=[1e308, 1.7e308, -1.7e308]),
        make_series_frame("fine", [1, 2, 4], x=[0.5, 0.1, 0.2]),
    )
    predictions = forecast(
        fit_chained_models(
            build_histories(rows, REGRESSOR_ROLES, min_dates=1), REGRESSOR_ROLES
        ),
        periods=2,
    )
    actual = predictions.groupBy("name", "model.status").agg(count("yhat")).collect()
    expected = {
        ("one date", "too_short", 0),
        ("overflows", "failed", 0),
        ("fine", "fitted", 5),
    }
    assert set(map(tuple, actual)) == expected


def test_summary_compares_trailing_window_with_forecast_horizon(spark):
    linear_series = build_histories(
        to_spark(spark, make_series_frame("a", [1, 2, 3, 4])), TARGET_ONLY_ROLES
    )
    row = outlook(
        linear_series, TARGET_ONLY_ROLES, ModelSpec(seasonalities=()), periods=2
    ).first()
    assert (row["date"], row["actual_mean"]) == (day(3), 3.5)
    assert row["mean_change"] == pytest.approx(0.571429, abs=1e-6)
    assert row["sentence"] == "Forecast 57.1% change over next 2 days, from 3.5 to 5.5"


def test_overall_summary_uses_unweighted_mean(spark):
    means = {"actual_mean": 1.0, "past_mean": [5, 50], "forecast_mean": [1, 50]}
    summaries = pd.DataFrame({"date": [day(0), day(4)], **means})
    row = summarize_overall(
        to_spark(spark, summaries), ColumnRoles((), "deaths"), "states"
    ).first()
    assert (row["ratio_pct"], row["change_pct"]) == pytest.approx(
        (92.727273, -7.272727)
    )
    assert row["sentence"] == (
        "Averages for 2 states with last update at 2019-01-05 are: "
        "past deaths 27.5, forecast deaths 25.5, change -7.3%"
    )


def test_filtering_on_model_column_does_not_refit(rows, fits):
    fit(build_histories(rows, TARGET_ONLY_ROLES), TARGET_ONLY_ROLES).where(
        "model.status = 'fitted'"
    ).collect()
    assert fits.value == len(GROUND_TRUTH)


def test_infers_regressors_from_numeric_and_boolean_columns(rows):
    extra_columns = {
        "note": "'text'",
        "rain": "cast(day(date) AS decimal(5, 2))",
        "closed": "x > 1",
    }
    extended_df = rows.withColumns(
        {name: expr(sql) for name, sql in extra_columns.items()}
    )
    roles = ColumnRoles.of(extended_df, ["name"], "y")
    assert roles == ColumnRoles(("name",), "y", ("x", "rain", "closed"))
    summaries = to_pandas(outlook(build_histories(extended_df, roles), roles))
    assert np.isfinite(summaries["forecast_mean"]).sum() == len(GROUND_TRUTH)


@pytest.mark.parametrize(
    "settings", [{"changepoint_prior_scale": 0}, {"changepoint_share": 1.5}]
)
def test_rejects_invalid_model_spec(settings):
    with pytest.raises(ValueError):
        ModelSpec(**settings)


def test_rejects_measure_name_colliding_with_output_column(rows):
    roles = ColumnRoles(("name",), "y", ("trend",))
    with pytest.raises(ValueError, match="trend"):
        fit(build_histories(rows.withColumnRenamed("x", "trend"), roles), roles)
