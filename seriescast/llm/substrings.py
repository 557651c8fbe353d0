"""Exact substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of its
shingles. Equal windows have equal minimisers, and adjacent windows usually share one. Each run of
windows is therefore packed into a single string and shuffled to its minimiser's bucket, where
sorting the windows by their words finds the first occurrence of each, as in k-mer counting
(Deorowicz et al., 2015). Hashes are used only for partitioning, never to test windows for equality.

Runs overlap, so packing all of them would produce three times the corpus size. Minimisers are
therefore counted first, and runs with a unique minimiser are never packed or shuffled as text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    split,
    struct,
    when,
)

from seriescast.llm.batches import get_list_offsets, rebatch_by_text_size, make_text_udf
from seriescast.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    first_row_per_group,
    materialize,
)
from seriescast.llm.words import hash_shingles, to_space_delimited_bytes, split_words
from seriescast.workspace import repartition_for_compute, temporary

_POSITION_KEY = (*DOC_KEY, "start")
_RUN_SCHEMA = "doc bigint, variant bigint, start int, n_windows int, minimiser bigint"
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class WindowSpec:
    """Substring deduplication settings. Only ``window_words`` affects results.

    A minimiser with more than ``bucket_runs`` runs is treated as a skewed key. Its windows are
    partitioned across all tasks by their words instead of going to a single bucket.
    """

    window_words: int = 20
    minimiser_words: int = 7
    bucket_runs: int = 256

    def __post_init__(self):
        if not 1 <= self.minimiser_words <= self.window_words:
            raise ValueError(
                "A minimiser needs between one word and those of a whole window."
            )


def remove_repeated_passages(
    docs: DataFrame, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Remove from ``text`` every word in a window that duplicates an earlier window in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word position. Duplicates are detected
    on the original input. ``removed`` lists the removed spans as ``start`` and exclusive ``end`` word
    indices. Whitespace following a span is removed with it; null texts and texts without duplicates
    are unchanged. No rows are dropped. Rows with the same id and text count as one document and get
    the same result; other rows that share an id are ordered by a hash of their text.
    """
    texts = docs.select(*doc_key_columns(), "text")
    shared_runs = _find_shared_runs(texts, spec)
    with temporary(_pack_shared_runs(texts, shared_runs, spec)) as packed_runs:
        duplicate_bitmaps = materialize(
            _build_duplicate_bitmaps(shared_runs, packed_runs, spec), "repeat-marks"
        )
    keyed_rows = docs.select(*doc_key_columns(), struct("*").alias("row")).join(
        duplicate_bitmaps, [*DOC_KEY], "left"
    )
    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    remove_passages_udf = make_text_udf(
        functools.partial(_remove_marked_passages, spec), _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    keyed_rows = keyed_rows.withColumn(
        "cut", remove_passages_udf(when(isnotnull("marks"), col("row.text")), "marks")
    )
    row_struct = col("row").withField("text", coalesce("cut.text", "row.text"))
    return keyed_rows.select(
        row_struct.withField("removed", col("cut.removed")).alias("row")
    ).select("row.*")


def _find_shared_runs(texts: DataFrame, spec: WindowSpec) -> DataFrame:
    """Collect each document's ``runs`` whose minimiser occurs more than once in the corpus."""
    is_skewed = (col("count") > spec.bucket_runs).alias("is_crowded")
    runs_agg = collect_set(struct("start", "n_windows", "minimiser", is_skewed)).alias(
        "runs"
    )
    with (
        temporary(
            texts.mapInArrow(functools.partial(_find_runs, spec), _RUN_SCHEMA)
        ) as runs,
        temporary(
            runs.groupBy("minimiser").count().where("count > 1")
        ) as shared_minimisers,
    ):
        return materialize(
            runs.join(shared_minimisers, "minimiser").groupBy(*DOC_KEY).agg(runs_agg),
            "shared-runs",
        )


def _pack_shared_runs(
    texts: DataFrame, shared_runs: DataFrame, spec: WindowSpec
) -> DataFrame:
    """Pack each shared run into a string and deduplicate, as later copies cannot contain a first occurrence."""
    packed_runs = texts.join(shared_runs, [*DOC_KEY]).mapInArrow(
        functools.partial(_pack_runs, spec),
        f"{_RUN_SCHEMA}, is_crowded boolean, packed string",
    )
    return first_row_per_group(packed_runs, ["minimiser", "packed"], _POSITION_KEY)


def _build_duplicate_bitmaps(
    shared_runs: DataFrame, packed_runs: DataFrame, spec: WindowSpec
) -> DataFrame:
    """Build a sparse bitmap of duplicate window start positions for each document that has any."""
    bucketed_occurrences = _find_first_occurrences(
        repartition_for_compute(packed_runs.where("NOT is_crowded"), "minimiser"), spec
    )
    first_occurrences = bucketed_occurrences.union(
        _find_first_occurrences(packed_runs.where("is_crowded"), spec)
    )
    window_starts = sequence("start", col("start") + col("n_windows") - 1)
    candidates = shared_runs.select(*DOC_KEY, inline("runs")).select(
        *DOC_KEY, explode(window_starts)
    )
    # Every first occurrence is also a candidate, so XOR cancels it out and leaves only the duplicates.
    bitmap_blocks = (
        first_occurrences.union(candidates)
        .groupBy(*DOC_KEY, expr("start div 64").alias("block"))
        .agg(expr("bit_xor(shiftleft(1L, start % 64))").alias("bits"))
        .where("bits != 0")
    )
    return bitmap_blocks.groupBy(*DOC_KEY).agg(
        collect_list(struct("block", "bits")).alias("marks")
    )


def _find_first_occurrences(packed_runs: DataFrame, spec: WindowSpec) -> DataFrame:
    shifts = explode(sequence(lit(0), col("n_windows") - 1))
    exploded = packed_runs.withColumn("words", split("packed", " ")).withColumn(
        "shift", shifts
    )
    windows = exploded.select(
        "minimiser",
        array_join(F.slice("words", col("shift") + 1, spec.window_words), " ").alias(
            "window"
        ),
        *DOC_KEY,
        (col("start") + col("shift")).alias("start"),
    )
    return first_row_per_group(windows, ["minimiser", "window"], _POSITION_KEY).select(
        *_POSITION_KEY
    )


def _find_runs(
    spec: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingles_per_window = spec.window_words - spec.minimiser_words + 1
    for batch in rebatch_by_text_size(batches):
        words, doc_offsets = split_words(batch["text"])
        n_windows = len(words) - spec.window_words + 1
        if n_windows < 1:
            continue
        hashes = hash_shingles(words, spec.minimiser_words)
        minimisers = functools.reduce(
            np.minimum, [hashes[i : i + n_windows] for i in range(shingles_per_window)]
        )
        positions = np.arange(n_windows)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))[:n_windows]
        remaining_windows = (
            doc_offsets[row_indices + 1] - spec.window_words + 1 - positions
        )
        # Also start a new run when an equal hash replaces the minimiser, so no window repeats within a run.
        is_run_start = positions == doc_offsets[row_indices]
        is_run_start[1:] |= (minimisers[1:] != minimisers[:-1]) | (
            hashes[: n_windows - 1] == minimisers[:-1]
        )
        run_starts = np.flatnonzero(is_run_start & (remaining_windows > 0))
        run_lengths = np.minimum(
            np.diff(run_starts, append=n_windows), remaining_windows[run_starts]
        )
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_indices[run_starts]) for key in DOC_KEY},
                "start": (run_starts - doc_offsets[row_indices[run_starts]]).astype(
                    np.int32
                ),
                "n_windows": run_lengths.astype(np.int32),
                "minimiser": minimisers[run_starts].view(np.int64),
            }
        )


def _pack_runs(
    spec: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, doc_offsets = split_words(batch["text"])
        data, byte_offsets = to_space_delimited_bytes(words)
        runs = batch["runs"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(get_list_offsets(batch["runs"]))
        )
        run_starts = doc_offsets[row_indices] + runs.field("start").to_numpy()
        run_ends = (
            run_starts + runs.field("n_windows").to_numpy() + spec.window_words - 1
        )
        byte_spans = zip(
            byte_offsets[run_starts].tolist(), byte_offsets[run_ends].tolist()
        )
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_indices) for key in DOC_KEY},
                **{field.name: runs.field(field.name) for field in runs.type},
                "packed": pa.array(
                    [data[start : end - 1] for start, end in byte_spans], pa.string()
                ),
            }
        )


def _remove_marked_passages(
    spec: WindowSpec, texts: pa.Array, marks: pa.ListArray
) -> list[dict]:
    results = [{"text": None, "removed": []}] * len(texts)
    doc_offsets = get_list_offsets(marks)
    block_indices = marks.flatten().field("block").to_numpy()
    bits = marks.flatten().field("bits").to_numpy().astype("<i8")
    for row in np.flatnonzero(np.diff(doc_offsets)):
        doc_slice = slice(doc_offsets[row], doc_offsets[row + 1])
        set_bits = np.flatnonzero(
            np.unpackbits(bits[doc_slice].view(np.uint8), bitorder="little")
        )
        window_starts = np.sort(
            block_indices[doc_slice][set_bits // 64] * 64 + set_bits % 64
        )
        is_span_boundary = np.diff(window_starts) > spec.window_words
        span_starts = window_starts[np.append(True, is_span_boundary)]
        span_ends = window_starts[np.append(is_span_boundary, True)] + spec.window_words
        results[row] = {
            "text": _remove_word_spans(
                texts[row].as_buffer().to_pybytes(), span_starts, span_ends
            ),
            "removed": list(zip(span_starts.tolist(), span_ends.tolist())),
        }
    return results


def _remove_word_spans(
    text: bytes, span_starts: np.ndarray, span_ends: np.ndarray
) -> str:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    retained_spans = zip(
        [0, *word_offsets[span_ends]], [*word_offsets[span_starts], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_spans).decode()
