from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import udf

from seriescast.workspace import (
    RollingCheckpoint,
    materialize,
    materialize_for_join,
    new_scratch_path,
    scratch,
    get_checkpoint_dir,
    repartition_for_compute,
    write_and_reload,
    temporary,
)
from tests.helpers import list_scratch_folders


def make_session_stub(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir_config():
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_checkpoint_dir(make_session_stub("yarn", **conf)) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_stub("yarn"))


def test_local_mode_uses_default_checkpoint_dir():
    assert Path(get_checkpoint_dir(make_session_stub("local[2]"))).is_dir()


def test_repartition_uses_configured_shuffle_partitions_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", {"spark.sql.shuffle.partitions": "5000"}.get)
    assert repartition_for_compute(spark.range(3), "id").rdd.getNumPartitions() == 5000


def test_intermediate_results_use_checkpoint_dir_and_are_computed_once(spark):
    assert new_scratch_path(spark, "label").startswith(get_checkpoint_dir(spark))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda n: call_count.add(1) or n, "bigint")
    materialized_df = materialize(
        spark.range(10).select(counting_udf("id").alias("id"))
    )
    assert (
        len(materialized_df.orderBy("id").collect())
        == materialized_df.count()
        == call_count.value
        == 10
    )
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_temporary_table_deletes_only_its_own_directory(spark):
    with temporary(spark.range(3)) as outer_df:
        with pytest.raises(KeyError), temporary(outer_df) as inner_df:
            inner_dir = Path(urlparse(inner_df.inputFiles()[0]).path).parent
            raise KeyError
        assert not inner_dir.exists()
        assert outer_df.count() == 3


def test_scratch_context_deletes_only_directories_created_inside_it(spark, tmp_path):
    existing_df = materialize_for_join(spark.range(3))
    initial_dirs = list_scratch_folders(spark)
    with scratch(spark):
        outer_df = materialize_for_join(existing_df)
        with pytest.raises(KeyError), scratch(spark):
            inner_file = Path(
                urlparse(materialize_for_join(outer_df).inputFiles()[0]).path
            )
            raise KeyError
        assert not inner_file.exists()
        result_df = write_and_reload(
            materialize_for_join(outer_df), str(tmp_path / "result")
        )
    assert list_scratch_folders(spark) == initial_dirs
    assert existing_df.count() == result_df.count() == 3


def test_rolling_checkpoint_keeps_only_latest_result_even_if_a_step_fails(spark):
    def double_ids(df):
        return materialize_for_join(df).selectExpr("2 * id AS id")

    initial_dirs, checkpoint, df = (
        list_scratch_folders(spark),
        RollingCheckpoint(spark),
        spark.range(3),
    )
    for label in ("first", "second", "third"):
        df = checkpoint.advance(label, double_ids, df)
    with pytest.raises(ZeroDivisionError):
        checkpoint.advance("fourth", lambda: double_ids(df).limit(1 // 0))
    assert [
        name.split("-")[0] for name in list_scratch_folders(spark) - initial_dirs
    ] == ["third"]
    assert sorted(row.id for row in df.collect()) == [0, 8, 16]
