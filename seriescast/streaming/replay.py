"""Replay stored tables through a streaming job, to backfill it or test checkpoint recovery."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seriescast.filesystem import FileSystem
from seriescast.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    new_scratch_path,
    get_parallelism,
)

NUM_REPLAY_BATCHES = 3

# A query copies the session config on startup, so only one may start at a time.
_QUERY_START_LOCK = threading.Lock()


class ReplaySource:
    """A file source that stages ``rows`` and moves them into its input directory batch by batch.

    Rows with equal ``batch_keys`` arrive in the same batch; otherwise the order is arbitrary.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_keys: Sequence[Column | str],
        file_format: str = "parquet",
        deliveries: int = NUM_REPLAY_BATCHES,
    ):
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self._format = file_format
        root = new_scratch_path(self.spark, "replay")
        self.path = f"{root}/inbox"
        self.deliveries = deliveries
        self._waiting, self._files = f"{root}/waiting", FileSystem(self.spark, root)
        batched_df = rows.withColumn(
            "delivery", pmod(xxhash64(*batch_keys), lit(deliveries))
        )
        batched_df.write.format(file_format).partitionBy("delivery").save(self._waiting)
        self._files.make_folder(self.path)

    def stream(self) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        reader = self.spark.readStream.format(self._format).schema(self._schema)
        return reader.load(self.path, recursiveFileLookup=True)

    def deliver(self, batch_index: int) -> None:
        staged_path = f"{self._waiting}/delivery={batch_index}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self.path}/{batch_index}")


def replay(
    writer: DataStreamWriter, checkpoint_dir: str, *sources: ReplaySource
) -> None:
    """Deliver each batch, then run the query from ``checkpoint_dir`` until it has caught up."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    for batch_index in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(batch_index)
        _start_query(sources[0].spark, writer).awaitTermination()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with one state partition per task, since AQE cannot coalesce them."""
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
