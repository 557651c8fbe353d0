"""Pack documents into training sequences, splitting only those longer than a sequence.

Spark computes a histogram of chunk lengths, ``patterns`` turns it into a packing plan, and each
chunk is assigned a slot in the plan based on its rank among chunks of the same length.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from seriescast.llm.batches import offsets, rebatch_by_text_size
from seriescast.llm.frames import materialize, with_prefix_sum
from seriescast.llm.patterns import PackingPattern, plan_packing, schedule
from seriescast.llm.tokens import ENCODE_BATCH_BYTES, Encoder, to_binary_id_column

MAX_SEQUENCE_LENGTH = 4096

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    encoder: Callable[[], Encoder],
    capacity: int = MAX_SEQUENCE_LENGTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length``, the binary
    ``ids`` and the passthrough columns in ``keep``. Null or empty text yields one chunk containing
    the end-of-text token. Rows with a null or duplicate ``doc_id`` are chunked like any other.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text", *keep)
    schema = StructType(
        [*StructType.fromDDL(_CHUNK_SCHEMA), *texts.drop("doc_id", "text").schema]
    )
    return texts.mapInArrow(
        functools.partial(_chunk_batches, encoder, capacity), schema.toNullable()
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack chunks into sequences, adding ``sequence_id`` and ``offset`` columns.

    Sequences are filled contiguously from offset 0, and every row gets its own slot, including
    duplicates. Chunks of equal length are assigned in order of a hash of ``doc_id`` and ``piece``,
    so the result is deterministic. Rows whose ``length`` is null or not between 1 and ``capacity``
    cannot be packed and get nulls in both columns.
    """
    keyed_rows, chunk_sizes = _build_keyed_rows_and_sizes(
        chunks, xxhash64("doc_id", "piece"), capacity
    )
    return _join_placements(
        keyed_rows,
        _assign_placements(chunk_sizes.withColumn("phase", lit(0)), capacity, phases=1),
    )


def pack_chunks_in_order(
    chunks: DataFrame,
    order_col: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    phases: int = 16,
) -> DataFrame:
    """Pack into as many sequences as ``pack_chunks``, with ids roughly ordered by ``order_col``.

    Chunks are sorted (nulls first, ties broken by hash) and split into ``phases`` equal groups, and
    each phase fills as many patterns as it can. Order is preserved to within about one phase, except
    for chunks that are deferred because their pattern also needs a chunk of a rare length.
    """
    sort_key = struct(
        col(order_col).alias("order"), xxhash64("doc_id", "piece").alias("tie")
    )
    keyed_rows, chunk_sizes = _build_keyed_rows_and_sizes(chunks, sort_key, capacity)
    phased_sizes = with_prefix_sum(
        chunk_sizes, "turn", lit(1), ["draw", "key"]
    ).selectExpr(
        "key",
        "length",
        "turn AS draw",
        f"turn * {phases} div {max(chunk_sizes.count(), 1)} AS phase",
    )
    return _join_placements(
        keyed_rows,
        _renumber_sequences(
            _assign_placements(materialize(phased_sizes, "turns"), capacity, phases)
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunk_struct = struct("offset", "doc_id", "length", "ids")
    sequences = packed_chunks.where(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(sort_array(collect_list(chunk_struct)).alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _build_keyed_rows_and_sizes(
    chunks: DataFrame, sort_key: Column, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return all chunks with a surrogate ``key``, and a narrow projection of those that fit a sequence."""
    keyed_rows = chunks.select(
        struct("*").alias("row"),
        col("length").cast("bigint"),
        sort_key.alias("draw"),
        monotonically_increasing_id().alias("key"),
    )
    keyed_rows = materialize(keyed_rows, "pieces")
    return keyed_rows.select("key", "row"), keyed_rows.drop("row").where(
        col("length").between(1, capacity)
    )


def _assign_placements(chunk_sizes: DataFrame, capacity: int, phases: int) -> DataFrame:
    phase_histograms = np.zeros((phases, capacity + 1), np.int64)
    for phase, length, count in (
        chunk_sizes.groupBy("phase", "length").count().collect()
    ):
        phase_histograms[phase, length] = count
    runs = schedule(plan_packing(phase_histograms.sum(axis=0)), phase_histograms)
    # Safe to broadcast: the slot table grows with capacity and phases, not with the number of chunks.
    slots = broadcast(chunk_sizes.sparkSession.createDataFrame(_build_slot_table(runs)))
    return (
        with_prefix_sum(
            chunk_sizes.drop("phase"),
            "rank",
            lit(1),
            ["draw", "key"],
            within=["length"],
        )
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "key",
            "draw",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _renumber_sequences(placements: DataFrame) -> DataFrame:
    """Renumber sequences by the mean sort position (``draw``) of their chunks."""
    mean_position = avg("draw").over(Window.partitionBy("sequence_id"))
    with_sort_keys = materialize(
        placements.withColumns(
            {"due": mean_position, "opens": expr("int(offset = 0)")}
        ),
        "places",
    )
    # The chunk at offset 0 sorts last in its sequence, so all its chunks get the same exclusive prefix sum.
    renumbered = with_prefix_sum(
        with_sort_keys, "number", col("opens"), ["due", "sequence_id", "opens"]
    )
    return renumbered.selectExpr("key", "number AS sequence_id", "offset")


def _join_placements(keyed_rows: DataFrame, placements: DataFrame) -> DataFrame:
    row_struct = col("row").withField("sequence_id", col("sequence_id"))
    row_struct = row_struct.withField("offset", col("offset"))
    return (
        keyed_rows.join(placements, "key", "left")
        .select(row_struct.alias("row"))
        .select("row.*")
    )


def _build_slot_table(runs: Iterator[tuple[PackingPattern, int]]) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each length in each pattern run."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in runs:
        offset = 0
        for length, count in Counter(pattern).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += count * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _chunk_batches(
    encoder: Callable[[], Encoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_offsets = encoder().encode(batch["text"])
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = np.arange(len(row_indices)) - offsets(n_chunks)[row_indices]
        chunk_offsets = np.append(
            doc_offsets[row_indices] + chunk_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary_id_column(token_ids, chunk_offsets),
                **{
                    name: batch[name].take(row_indices)
                    for name in batch.schema.names[2:]
                },
            }
        )
