"""Arrow batching helpers for applying NumPy functions to Spark columns in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Batch functions use 10-30x the size of their input text in memory, so the input is sliced.
SLICE_BYTES = 2 << 20


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices with a total size of about ``limit``.

    A slice may exceed ``limit``, but by less than the size of its last row.
    """
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    return (
        batch[rows] for batch in batches for rows in _slice_texts(batch["text"], limit)
    )


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the ``offsets`` of the lists within ``lists.flatten()``."""
    return offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def make_text_udf(batch_fn: Callable, return_type: str) -> Callable[..., Column]:
    """Create a scalar Arrow UDF over a text column and any additional columns.

    ``batch_fn`` receives Arrow arrays one slice at a time, with null texts replaced by empty
    strings, and must return one value of the DDL type ``return_type`` per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for rows in _slice_texts(texts, SLICE_BYTES):
            values = batch_fn(
                texts[rows].fill_null(""), *[col[rows] for col in extra_cols]
            )
            results.append(pa.array(values, arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, spark_type)


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that lazily caches ``factory(*data)`` per worker.

    ``data`` must not contain objects from this package, which may not be installed on executors.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def _slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
