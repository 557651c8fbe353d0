"""Store a corpus as one stream of token ids in ``doc_id`` order, in compressed plane files.

The output folder contains the token files under ``planes`` and two Parquet tables: ``documents``
maps each document to its file and offset, and ``files`` maps each file to its offset in the stream.
Every task attempt writes to a unique file name, and only the attempt that Spark commits is recorded
in the tables, so failed and retried tasks are safe.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriescast.filesystem import FileSystem
from seriescast.llm.batches import slice_by_size, rebatch_by_text_size
from seriescast.llm.frames import DOC_KEY, doc_key_columns, window_prefix_sum
from seriescast.llm.planes import PlaneFormat, PlaneReader, PlaneWriter
from seriescast.llm.tokens import ENCODE_BATCH_BYTES, Encoder
from seriescast.sources.files import resolve_arrow_filesystem
from seriescast.workspace import (
    repartition_for_compute,
    write_and_reload,
    get_parallelism,
)

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Callable[[], Encoder],
    layout: PlaneFormat = PlaneFormat(),
) -> None:
    """Tokenize every row and write it to a new ``folder``, which all executors must have access to.

    A null or empty text is encoded as just the end token. Null document ids sort last. Duplicate
    rows are all written, and rows with the same id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    file_system = FileSystem(spark, folder)
    file_system.make_folder(f"{folder}/planes")
    texts = docs.select(*doc_key_columns(), col("doc_id").cast("bigint"), "text")
    sorted_df = texts.repartitionByRange(
        get_parallelism(spark), *DOC_KEY
    ).sortWithinPartitions(*DOC_KEY)
    write_partition = functools.partial(
        _write, file_system.qualify(f"{folder}/planes"), encoder, layout
    )
    index_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    files = write_and_reload(index_df, f"{folder}/documents").groupBy("file")
    files = files.agg(F.sum("n_tokens").alias("n_ids"))
    files.withColumn("first", window_prefix_sum("n_ids", ["file"])).write.parquet(
        f"{folder}/files"
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``file``, file ``offset``, ``n_tokens`` and ``start`` in the stream."""
    documents = spark.read.parquet(f"{folder}/documents")
    joined_df = documents.join(spark.read.parquet(f"{folder}/files"), "file")
    return joined_df.select(
        *documents.columns, (col("first") + col("offset")).alias("start")
    )


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and binary ``ids`` for any rows returned by ``read_token_index``."""
    location = FileSystem(index.sparkSession, folder).qualify(f"{folder}/planes")
    index_df = index.select("doc_id", "start", "file", "offset", "n_tokens")
    sorted_df = repartition_for_compute(index_df, "file").sortWithinPartitions(
        "file", "offset"
    )
    read_partition = functools.partial(_read_batches, location)
    return sorted_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _write(
    location: str,
    encoder: Callable[[], Encoder],
    layout: PlaneFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(location)
    # The partition id prefix makes file names sort in the same order as their id ranges.
    file_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.planes"
    with file_system.open_output_stream(f"{root}/{file_name}") as stream:
        writer = PlaneWriter(stream, layout)
        for docs in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
            ids, doc_offsets = encoder().encode(docs["text"])
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "file": pa.repeat(file_name, len(docs)),
                    "offset": writer.n_ids + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
            )
            writer.append(ids)
        writer.finish()


def _read_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(location)
    for batch in batches:
        row_offset = 0
        for file_name, rows in itertools.groupby(batch["file"].to_pylist()):
            index_batch = batch.slice(row_offset, len(list(rows)))
            row_offset += len(index_batch)
            with file_system.open_input_file(f"{root}/{file_name}") as stream:
                yield from _read_documents(PlaneReader(stream), index_batch)


def _read_documents(
    reader: PlaneReader, index_batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for row_slice in slice_by_size(index_batch["n_tokens"].to_numpy(), _IDS_PER_BATCH):
        docs = index_batch[row_slice]
        ids = map(reader.read, docs["offset"].to_pylist(), docs["n_tokens"].to_pylist())
        yield docs.select(["doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )
