"""Scratch storage, checkpointing and repartitioning utilities."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_FOLDER_KEY = "seriescast.scratchFolder"
# Sorting this many narrow rows takes about 100 MB.
_ROWS_PER_SORT_TASK = 1_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if _is_local_mode(spark):
        return _get_local_temp_dir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="seriescast-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's part of the checkpoint directory."""
    sc = spark.sparkContext
    app_dir = f"{get_checkpoint_dir(spark)}/seriescast/{sc.applicationId}"
    return f"{sc.getLocalProperty(_SCRATCH_FOLDER_KEY) or app_dir}/{label}-{uuid.uuid4().hex}"


def write_and_reload(
    frame: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet to the new directory ``path`` and read it back."""
    with _eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query finishes instead of on garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextlib.contextmanager
def temporary(
    frame: DataFrame, partition_by: list[str] | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` in its own scratch directory, which is deleted on exit."""
    folder = _ScratchFolder(frame.sparkSession, "temporary")
    try:
        yield write_and_reload(frame, folder.path, partition_by)
    finally:
        folder.remove()


@contextlib.contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every path this thread obtained from ``new_scratch_path`` inside the block.

    Data that must outlive the block has to be written to a path allocated outside it.
    """
    sc = spark.sparkContext
    folder = _ScratchFolder(spark, "scratch")
    previous_path = sc.getLocalProperty(_SCRATCH_FOLDER_KEY)
    sc.setLocalProperty(_SCRATCH_FOLDER_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_path)
        folder.remove()


class RollingCheckpoint:
    """Checkpoints a sequence of steps, each of which reads only the previous step's result.

    Regardless of the number of steps, at most two results and one step's intermediate tables are on
    disk at a time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: _ScratchFolder | None = None

    def advance(
        self, label: str, step: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Materialize ``step(*args)``, and only then delete the previous checkpoint."""
        folder = _ScratchFolder(self._spark, label)
        with scratch(self._spark):
            result = write_and_reload(step(*args), folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


class _ScratchFolder:
    """A removable scratch directory. This is the only place where the library deletes data."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.path = new_scratch_path(spark, label)

    def remove(self) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def materialize_for_join(frame: DataFrame) -> DataFrame:
    """Materialize a join input as Parquet, so Spark broadcasts it only if its files are small."""
    return write_and_reload(frame, new_scratch_path(frame.sparkSession, "join-side"))


def get_parallelism(spark: SparkSession) -> int:
    """One task per core, and on a cluster at least ``spark.sql.shuffle.partitions``."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of a CPU-bound step.

    The partition count is explicit because AQE would otherwise coalesce these small partitions.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *keys)


def repartition_for_sort(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys`` into partitions that can be sorted in memory."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(cores, n_rows // _ROWS_PER_SORT_TASK + 1), *keys)
