import datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from seriescast.filesystem import FileSystem
from seriescast.plans.county_panel import panel_by_state, store_panel_by_state
from seriescast.sources.stored import (
    StoredTable,
    hash_partition_expr,
    month_partition_expr,
)
from tests.helpers import count_rows_on_disk, collect_sorted_tuples

JANUARY = datetime.date(2022, 1, 5)
MARCH = datetime.date(2022, 3, 5)
INITIAL_ROWS = [("a", JANUARY, 1), ("a", MARCH, 2), (None, MARCH, 3)]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key string, date date, value int")


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), month_partition_expr())
    stored_table.replace(make_df(spark, INITIAL_ROWS))
    return stored_table


def test_upsert_writes_only_upserted_rows(spark, table):
    january_files = table.read([202201]).inputFiles()
    snapshot_df = table.read()
    updates = [("b", MARCH, 40), (None, MARCH, 30)]
    assert (
        collect_sorted_tuples(table.upsert(make_df(spark, updates), ["key", "date"]))
        == updates
    )
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS[:2], *updates]
    assert (
        collect_sorted_tuples(
            table.read(matching=make_df(spark, updates[1:]).select("key"))
        )
        == updates[1:]
    )
    assert table.read([202201]).inputFiles() == january_files
    assert collect_sorted_tuples(snapshot_df) == INITIAL_ROWS
    assert count_rows_on_disk(table.path) == len(INITIAL_ROWS) + len(updates)


def test_upsert_precedence_columns_override_write_order(spark, table):
    table.upsert(
        make_df(spark, [("a", JANUARY, 9), ("a", MARCH, None)]),
        ["key", "date"],
        ["value"],
    )
    assert collect_sorted_tuples(table.read()) == [("a", JANUARY, 9), *INITIAL_ROWS[1:]]


def test_small_updates_are_compacted_without_rewriting_base_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("seriescast.sources.stored._MAX_FOLDERS", 3)
    table.replace(make_df(spark, [(str(n), MARCH, n) for n in range(5000)]))
    base_files = set(table.read().inputFiles())
    for value in range(3):
        table.upsert(make_df(spark, [("7", MARCH, value)]), ["key", "date"])
    files = set(table.read().inputFiles())
    assert base_files < files and len(files) == len(base_files) + 1
    assert collect_sorted_tuples(table.read().where("key = '7'")) == [("7", MARCH, 2)]
    assert spark.read.parquet(*table.superseded()).count() == len(INITIAL_ROWS) + 3


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = StoredTable(spark, table.path, hash_partition_expr(["key"], 5))
    reopened.upsert(make_df(spark, [("a", MARCH, 20)]), ["key", "date"])
    assert reopened.partitions() == {202201, 202203}
    assert collect_sorted_tuples(reopened.read()) == [
        INITIAL_ROWS[0],
        ("a", MARCH, 20),
        INITIAL_ROWS[2],
    ]


def test_upsert_that_fails_before_commit_is_not_visible(spark, table, monkeypatch):
    def failing_move(*_):
        raise OSError("stopped")

    updates = make_df(spark, [("a", MARCH, 20)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "move", failing_move)
        table.upsert(updates, ["key", "date"])
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    table.upsert(updates, ["key", "date"])
    assert collect_sorted_tuples(table.read()) == [
        INITIAL_ROWS[0],
        ("a", MARCH, 20),
        INITIAL_ROWS[2],
    ]


def test_replace_can_empty_a_partition_but_rejects_rows_outside_it(spark, table):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(make_df(spark, INITIAL_ROWS), [202201])
    table.replace(make_df(spark, []), [202201])
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS[1:]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, table, tmp_path):
    table.replace(make_df(spark, []))
    assert (table.read().dtypes, table.read().count()) == (make_df(spark, []).dtypes, 0)
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "missing"), month_partition_expr()).read()


def test_stored_panel_is_sorted_replaceable_and_pruned_by_state(
    spark, awkward_dir, tmp_path
):
    first_run, second_run = (
        collect_sorted_tuples(store_panel_by_state(spark, awkward_dir, str(tmp_path)))
        for _ in "12"
    )
    assert first_run == second_run
    stored_table = panel_by_state(spark, str(tmp_path))
    for uri in stored_table.read().inputFiles():
        keys = pq.ParquetFile(urlparse(uri).path).read(
            ["state", "county_fips_code", "date"]
        )
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )
    state_df = stored_table.lookup(state="AL ")
    assert state_df.count() == {state: n_rows for state, n_rows, *_ in first_run}["AL "]
    assert len(state_df.inputFiles()) == 1
