"""Test that incremental, resumed and streaming runs match a batch run and skip completed work."""

import datetime
import re

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, month

from seriescast.operators.forecast import forecast_ahead, outlook
from seriescast.operators.incremental import (
    forecast_missing_partitions,
    upsert_changed_summaries,
)
from seriescast.operators.models import ModelSpec, fit, fit_chained_models
from seriescast.operators.reports import upsert_increments
from seriescast.operators.series import ColumnRoles, build_histories
from seriescast.plans import district_forecasts, streams
from seriescast.plans.streams_sql import REPORTED_STATE_HISTORY
from seriescast.plans.tables import (
    COUNTY_KEYS,
    DEATHS_ONLY_ROLES,
    DEATHS_FROM_CASES_ROLES,
    STATE,
    load_district_histories,
    table,
)
from seriescast.sources.stored import (
    StoredTable,
    hash_partition_expr,
    month_partition_expr,
)
from seriescast.streaming.forecasts import compute_band_alerts, write_forecast_stream
from seriescast.streaming.replay import ReplaySource, replay
from seriescast.streaming.reports import write_totals_stream
from tests.helpers import (
    assert_same_rows,
    day,
    load_district_history,
    physical_plan,
    count_rows_on_disk,
    run_sql,
    make_series_frame,
    to_spark,
    collect_sorted_tuples,
)

TARGET_ONLY_ROLES = ColumnRoles(("name",), "y")
TARGET_VALUES = np.random.default_rng(4).poisson(20, 60)


def inject_commit_failure(monkeypatch, stored_table, attempt):
    """Make the table's commit number ``attempt`` fail after its data files are written."""
    original_publish = stored_table._publish
    calls = []

    def failing_publish(*args):
        calls.append(args)
        if len(calls) == attempt:
            raise OSError("stopped")
        original_publish(*args)

    monkeypatch.setattr(stored_table, "_publish", failing_publish)


def assert_equals_batch(result_df, batch_df):
    assert_same_rows(
        result_df.toArrow(), batch_df.select(result_df.columns).toArrow(), tolerance=0
    )


def test_refresh_refits_only_changed_series(spark, tmp_path, fits):
    stored_table = StoredTable(spark, str(tmp_path), hash_partition_expr(["name"], 4))

    def refresh(spec=ModelSpec(), **values):
        df = to_spark(
            spark, *[make_series_frame(name, y) for name, y in values.items()]
        )
        fits_before = fits.value
        result = upsert_changed_summaries(
            stored_table,
            build_histories(df, TARGET_ONLY_ROLES),
            TARGET_ONLY_ROLES,
            spec,
        )
        return [
            row["action"] for row in result.orderBy("name").collect()
        ], fits.value - fits_before

    updated_values = {
        "a": TARGET_VALUES,
        "b": TARGET_VALUES,
        "c": TARGET_VALUES + (TARGET_VALUES == TARGET_VALUES[3]),
        "d": TARGET_VALUES,
    }
    assert refresh(
        a=TARGET_VALUES, b=TARGET_VALUES[:50], c=TARGET_VALUES, d=TARGET_VALUES[:1]
    ) == (["inserted"] * 3, 3)
    assert refresh(**updated_values) == (["kept", "updated", "updated", "inserted"], 3)
    assert refresh(**updated_values) == (["kept"] * 4, 0)
    assert refresh(ModelSpec(multiplicative=False), **updated_values) == (
        ["updated"] * 4,
        4,
    )


def test_refreshed_districts_match_batch(spark, any_dir):
    refreshed_df = district_forecasts.refresh_changed_forecasts(spark, any_dir)
    batch_df = outlook(
        load_district_histories(spark, any_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    assert_equals_batch(refreshed_df.drop("action"), batch_df)
    cutoff = load_district_history(any_dir)["date"].max() - datetime.timedelta(28)
    dates = load_district_history(any_dir, "deaths", "cases").groupby("district_id")[
        "date"
    ]
    for row in refreshed_df.collect():
        in_initial_load = dates.get_group(row["district_id"]) <= cutoff
        expected = (
            "inserted"
            if in_initial_load.sum() < 2
            else "kept" if in_initial_load.all() else "updated"
        )
        assert row["action"] == expected


def test_resume_skips_committed_partitions_and_ignores_uncommitted_files(
    spark, tmp_path, fits, monkeypatch
):
    series = build_histories(
        to_spark(spark, *[make_series_frame(n, TARGET_VALUES + n) for n in range(12)]),
        TARGET_ONLY_ROLES,
    )
    stored_table = StoredTable(spark, str(tmp_path), "name % 3")
    inject_commit_failure(monkeypatch, stored_table, attempt=2)
    with pytest.raises(OSError, match="stopped"):
        forecast_missing_partitions(stored_table, series, TARGET_ONLY_ROLES)
    assert (stored_table.read().count(), fits.value) == (4 * 90, 8)
    assert not forecast_missing_partitions(
        stored_table, series, TARGET_ONLY_ROLES, max_parts=1
    )
    assert forecast_missing_partitions(stored_table, series, TARGET_ONLY_ROLES)
    assert forecast_missing_partitions(stored_table, series, TARGET_ONLY_ROLES)
    assert fits.value == 16
    assert_equals_batch(
        stored_table.read().drop("n_obs"),
        forecast_ahead(fit(series, TARGET_ONLY_ROLES)),
    )


@pytest.mark.parametrize("parts", [2, 5])
def test_resume_with_new_partition_count_and_series_matches_batch(
    spark, tmp_path, fits, parts
):
    series = build_histories(
        to_spark(spark, *[make_series_frame(n, TARGET_VALUES + n) for n in range(16)]),
        TARGET_ONLY_ROLES,
    )
    partial_table = StoredTable(spark, str(tmp_path), hash_partition_expr(["name"], 3))
    assert not forecast_missing_partitions(
        partial_table, series.where("name < 9"), TARGET_ONLY_ROLES, max_parts=1
    )
    resumed_table = StoredTable(
        spark, str(tmp_path), hash_partition_expr(["name"], parts)
    )
    assert forecast_missing_partitions(resumed_table, series, TARGET_ONLY_ROLES)
    assert fits.value == 16
    assert_equals_batch(
        resumed_table.read().drop("n_obs"),
        forecast_ahead(fit(series, TARGET_ONLY_ROLES)),
    )


def test_resumed_districts_match_batch(spark, any_dir):
    fitted = fit_chained_models(
        load_district_histories(spark, any_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    batch_df = forecast_ahead(fitted).select("*", "model.n_obs")
    assert_equals_batch(
        district_forecasts.resume_forecast_run(spark, any_dir), batch_df
    )


def test_streamed_summaries_match_batch(spark, any_dir):
    batch_df = outlook(
        load_district_histories(spark, any_dir, DEATHS_FROM_CASES_ROLES),
        DEATHS_FROM_CASES_ROLES,
    )
    assert_equals_batch(streams.stream_forecast_refresh(spark, any_dir), batch_df)


def test_micro_batch_refits_only_affected_series(spark, tmp_path, fits):
    source = ReplaySource(
        to_spark(spark, *[make_series_frame(n, TARGET_VALUES + n) for n in range(9)]),
        ["name"],
    )
    daily_table = StoredTable(
        spark, str(tmp_path / "days"), hash_partition_expr(["name"], 4)
    )
    summary_table = StoredTable(
        spark, str(tmp_path / "summaries"), hash_partition_expr(["name"], 2)
    )
    replay(
        write_forecast_stream(
            source.stream(), daily_table, summary_table, TARGET_ONLY_ROLES
        ),
        str(tmp_path / "state"),
        source,
    )
    assert summary_table.version() > 2
    assert summary_table.read().count() == fits.value == 9


def test_micro_batch_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    source = ReplaySource(
        to_spark(spark, *[make_series_frame(n, TARGET_VALUES + n) for n in range(6)]),
        ["name"],
    )
    daily_table, summary_table = (
        StoredTable(spark, str(tmp_path / name), "name") for name in "ab"
    )
    original_read = daily_table.read
    partitions_read = []

    def recording_read(partitions=(), matching=None):
        partitions_read.extend(partitions)
        return original_read(partitions, matching)

    monkeypatch.setattr(daily_table, "read", recording_read)
    replay(
        write_forecast_stream(
            source.stream(), daily_table, summary_table, TARGET_ONLY_ROLES
        ),
        str(tmp_path / "state"),
        source,
    )
    assert sorted(partitions_read) == list(range(6))


@pytest.mark.parametrize("n_entities", [10, 100])
def test_late_report_writes_two_rows_regardless_of_table_size(
    spark, tmp_path, n_entities
):
    stored_table = StoredTable(spark, str(tmp_path), month_partition_expr())
    columns = ["name", "date", "total", "received_at", "report_id"]
    reports = [(name, day(n), n, 0, 0) for name in range(n_entities) for n in range(50)]
    for batch in (reports, [(3, day(20), 99, 1, 1)]):
        upsert_increments(
            stored_table, spark.createDataFrame(batch, columns), ["name"], ["total"]
        )
    assert count_rows_on_disk(tmp_path) == len(reports) + 2
    changed_df = stored_table.read().where("abs(daily_total) > 1")
    assert collect_sorted_tuples(changed_df.select("date", "daily_total")) == [
        (day(20), 80),
        (day(21), -78),
    ]


def test_upsert_reads_old_partitions_only_for_long_date_gaps(
    spark, tmp_path, monkeypatch
):
    stored_table = StoredTable(spark, str(tmp_path), month_partition_expr())
    original_read = stored_table.read
    months_read = set()

    def recording_read(partitions=None, matching=None):
        months_read.update(
            stored_table.partitions() if partitions is None else partitions
        )
        return original_read(partitions, matching)

    def upsert(*reports):
        rows = [(name, day(offset), total, 0, 0) for name, offset, total in reports]
        columns = ["name", "date", "total", "received_at", "report_id"]
        months_read.clear()
        upsert_increments(
            stored_table, spark.createDataFrame(rows, columns), ["name"], ["total"]
        )
        return [
            row["daily_total"]
            for row in original_read().orderBy("name", "date").collect()
        ]

    monkeypatch.setattr(stored_table, "read", recording_read)
    assert upsert(("a", 0, 1), ("a", 40, 2), ("a", 70, 4), ("b", 1, 5)) == [0, 1, 2, 0]
    assert (upsert(("a", 100, 9)), months_read) == ([0, 1, 2, 5, 0], {201903})
    assert upsert(("b", 100, 12)) == [0, 1, 2, 5, 0, 7]
    assert upsert(("b", 2, 6)) == [0, 1, 2, 5, 0, 1, 6]


def test_restart_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = ReplaySource(
        table(spark, awkward_dir, "county_reports"), [month("date")], deliveries=4
    )
    increments, totals = (
        StoredTable(spark, str(tmp_path / name), month_partition_expr())
        for name in "ab"
    )
    writer = write_totals_stream(
        source.stream(), increments, totals, COUNTY_KEYS, STATE, ["deaths", "cases"]
    )
    inject_commit_failure(monkeypatch, totals, attempt=2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(writer, str(tmp_path / "state"), source)
    replay(writer, str(tmp_path / "state"), source)
    history = totals.read().withColumnRenamed("n_entities", "n_counties")
    assert_same_rows(history.toArrow(), run_sql(awkward_dir, REPORTED_STATE_HISTORY))


def test_alerts_use_out_of_sample_predictions(spark, any_dir, fits):
    alerts = streams.stream_band_alerts(spark, any_dir)
    cutoff = load_district_history(any_dir)["date"].max() - datetime.timedelta(90)
    history = load_district_history(any_dir, "deaths")
    history["has_model"] = (history["date"] <= cutoff).groupby(
        history["district_id"]
    ).transform("sum") >= 2
    assert fits.value == history["district_id"][history["has_model"]].nunique()
    columns = ["district_id", "date", "deaths", "has_model"]
    holdout_rows = history[history["date"] > cutoff][columns].itertuples(
        index=False, name=None
    )
    assert sorted(collect_sorted_tuples(alerts.select(columns))) == list(holdout_rows)
    for row in alerts.collect():
        if not row["has_model"]:
            assert row[4:] == (None,) * 4
        elif row["yhat_lower"] <= row["deaths"] <= row["yhat_upper"]:
            assert row["alert"] == "none"
        else:
            assert row["alert"] == ("high" if row["deaths"] > row["yhat"] else "low")

    df = table(spark, any_dir, "district_days")
    is_holdout = col("date") > cutoff
    models = fit(
        build_histories(df.where(~is_holdout), DEATHS_ONLY_ROLES), DEATHS_ONLY_ROLES
    )
    assert_equals_batch(
        alerts, compute_band_alerts(df.where(is_holdout), models, DEATHS_ONLY_ROLES)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write."""
    original_write = DataFrameWriter.parquet
    plans = []

    def recording_write(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans


@pytest.fixture(params=[0, 1000], ids=["many_keys", "few_keys"])
def broadcast_keys(request, monkeypatch):
    monkeypatch.setattr(
        "seriescast.operators.keys._BROADCAST_KEYS", request.param, raising=False
    )


def test_upsert_shuffles_existing_rows_once(
    spark, tmp_path, written_plans, broadcast_keys
):
    stored_table = StoredTable(spark, str(tmp_path), month_partition_expr())
    columns = ["name", "date", "total", "received_at", "report_id"]
    for batch in (
        [("a", day(0), 1, 0, 0), ("a", day(2), 50, 0, 1), ("a", day(4), 9, 0, 2)],
        [("a", day(2), 5, 2, 3), ("b", day(1), 7, 0, 4)],
        [("a", day(2), 70, 1, 5), ("a", day(3), 6, 1, 6)],
    ):
        upsert_increments(
            stored_table, spark.createDataFrame(batch, columns), ["name"], ["total"]
        )
    rows = stored_table.read().orderBy("name", "date").collect()
    assert [row["daily_total"] for row in rows] == [0, 4, 1, 3, 0]
    plan_above_scan = written_plans[-1].split("FileScan")[0]
    assert len(re.findall(r"\bExchange", plan_above_scan)) == 1


def test_totals_aggregation_shuffles_increments_once(
    spark, tmp_path, written_plans, broadcast_keys
):
    columns = ["group", "name", "date", "total", "received_at", "report_id"]
    reports = [(n % 2, n % 4, day(n % 5), n * (n % 5), n, n) for n in range(60)]
    source = ReplaySource(
        spark.createDataFrame(reports, columns), ["report_id"], deliveries=2
    )
    increments, totals = (
        StoredTable(spark, str(tmp_path / name), month_partition_expr())
        for name in "ab"
    )
    writer = write_totals_stream(
        source.stream(), increments, totals, ["group", "name"], ["group"], ["total"]
    )
    replay(writer, str(tmp_path / "state"), source)
    latest_totals = {(name, date): total for _, name, date, total, *_ in reports}

    def sum_increments(group, n):
        names = (group, group + 2)
        return sum(
            latest_totals[name, day(n)] - latest_totals[name, day(max(n - 1, 0))]
            for name in names
        )

    expected = [
        (group, day(n), 2, sum_increments(group, n))
        for group in range(2)
        for n in range(5)
    ]
    assert collect_sorted_tuples(totals.read()) == expected
    *_, aggregation_plan = (plan for plan in written_plans if "sum(daily_total" in plan)
    assert len(re.findall(r"\bExchange", aggregation_plan)) == 1
