"""Helpers for building small test inputs and comparing results."""

import datetime
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from seriescast.filesystem import FileSystem
from seriescast.workspace import new_scratch_path

START_DATE = datetime.date(2019, 1, 1)


def day(offset):
    return START_DATE + datetime.timedelta(days=int(offset))


def write_table(folder, name, rows, schema=None):
    """Write a list of dicts or a pandas DataFrame as a Parquet input table for the jobs."""
    if isinstance(rows, pd.DataFrame):
        table = pa.Table.from_pandas(rows, schema, preserve_index=False)
    else:
        table = pa.Table.from_pylist(rows, schema)
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table.replace_schema_metadata(), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert actual_row[name] == expected_row[name], (
                    actual_row,
                    expected_row,
                )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def to_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, sorted by ``sort_cols``."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def collect_sorted_tuples(df):
    """Collect all rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def make_series_frame(name, y, offsets=None, **regressors):
    """Build one series in long format, on consecutive days unless ``offsets`` is given."""
    dates = [day(offset) for offset in (range(len(y)) if offsets is None else offsets)]
    return pd.DataFrame(
        {"name": name, "date": dates, "y": np.asarray(y, float), **regressors}
    )


def to_spark(spark, *pdfs):
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(pdfs), preserve_index=False)
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def measure_rows_read_and_shuffled(spark, action):
    """Run ``action()`` and return its total input and shuffle write record counts."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return (
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def count_rows_on_disk(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def load_district_history(folder, *measures):
    """Load distinct district days where all ``measures`` are finite, sorted by district and date."""
    predicate = " AND ".join(
        ["true", *[f"isfinite({name}::DOUBLE)" for name in measures]]
    )
    sql = f"SELECT DISTINCT * FROM district_days WHERE {predicate} ORDER BY district_id, date"
    return run_sql(folder, sql).to_pandas()


def assert_plausible_forecast(summary, history, keys, target="deaths"):
    """Assert that summaries match their histories and most long series forecast near recent values."""
    groups = history.groupby(keys).filter(lambda group: len(group) >= 2).groupby(keys)
    summary = summary.set_index(keys).sort_index()
    assert summary["date"].to_dict() == groups["date"].max().to_dict()
    recent_mean = groups[target].apply(lambda values: values.tail(90).mean())
    np.testing.assert_allclose(summary["actual_mean"], recent_mean, atol=1e-9)
    assert np.isfinite(summary[["past_mean", "forecast_mean"]]).all(axis=None)
    if "n_obs" in summary:
        assert summary["n_obs"].to_dict() == groups.size().to_dict()
    if "mean_change" in summary:
        expected_change = (
            summary["forecast_mean"] / summary["past_mean"].replace(0, np.nan) - 1
        )
        np.testing.assert_allclose(summary["mean_change"], expected_change, atol=1e-9)
    has_long_history = groups.size() >= 365
    stddev = groups[target].std()
    for column, max_stddevs in (("past_mean", 0.25), ("forecast_mean", 2)):
        is_close = (summary[column] - recent_mean).abs() <= max_stddevs * stddev
        assert is_close[has_long_history].sum() >= 0.75 * has_long_history.sum(), column


def list_scratch_folders(spark):
    """Return the names of this application's scratch directories."""
    app_dir = new_scratch_path(spark, "unused").rpartition("/")[0]
    return set(FileSystem(spark, app_dir).names(app_dir))
