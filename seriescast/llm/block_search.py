"""Exact top-k inner-product search with block-max pruning.

Vectors are split into blocks by id, and each block stores the minimum and maximum of every
component. Their query-weighted sum is an upper bound on every score in the block. A query visits
blocks in descending bound order, scores them using their forward index, and stops when the bounds
fall below its k-th score (Mallia, Suel and Tonellotto, 2024). Pruning is more effective when
vectors with adjacent ids are similar.

Each task searches one segment of blocks for one batch of queries, so neither input has to be small.
The segment containing a query's own id is searched first, and its k-th score becomes the pruning
threshold for all other segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from seriescast.llm.batches import get_list_offsets
from seriescast.llm.frames import materialize, with_prefix_sum
from seriescast.workspace import repartition_for_compute, get_parallelism

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_MISSING_SCORE = np.iinfo(np.int64).min + 1
_COMPONENTS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class SearchSpec:
    """Row counts per block, segment and query batch. These settings do not affect the results.

    The segment size is reduced if some tasks would otherwise be idle.
    """

    block_rows: int = 32
    segment_rows: int = 8192
    batch_rows: int = 8192


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    values = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def search_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, spec: SearchSpec = SearchSpec()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have ``vec_id`` and an integer ``vector``; rows with a null in either are ignored.
    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Duplicate vectors are separate candidates, and queries with the same id share one
    ranking. Raises an error if components are large enough that a score might overflow 64 bits.
    """
    queries = _stage_valid_vectors(queries)
    vectors = _stage_valid_vectors(vectors)
    n_batches = max(-(-queries.count() // spec.batch_rows), 1)
    n_vectors = max(vectors.count(), 1)
    segment_rows = min(
        -(-n_vectors // get_parallelism(vectors.sparkSession)), spec.segment_rows
    )
    n_segments = -(-n_vectors // segment_rows)
    indexed = with_prefix_sum(vectors, "place", lit(1), ["vec_id"])
    segment = expr(f"int(place div {segment_rows})").alias("segment")
    indexed = materialize(indexed.select("vec_id", "vector", segment), "segments")
    batch = pmod(xxhash64("vec_id"), lit(n_batches)).cast("int")
    queries = queries.distinct()

    def search(query_df: DataFrame, vector_df: DataFrame, *keys: str) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _search_tile(left, right.sort_by("vec_id"), k, spec.block_rows)

        left, right = (
            repartition_for_compute(df, *keys).groupBy(*keys)
            for df in (query_df, vector_df)
        )
        return left.cogroup(right).applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)

    segment_lookup = indexed.groupBy("vec_id").agg(F.min("segment").alias("segment"))
    # Force a sort-merge join: Spark's estimates ignore array sizes, so it could otherwise
    # broadcast the queries.
    first_pass_queries = queries.join(segment_lookup.hint("merge"), "vec_id")
    thresholds = search(
        first_pass_queries.withColumn("floor", lit(_MISSING_SCORE)), indexed, "segment"
    )
    thresholds = thresholds.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    queries = queries.join(thresholds, "vec_id", "left").withColumn("batch", batch)
    replicated_queries = queries.withColumn("segment", _explode_range(n_segments))
    candidates = search(
        replicated_queries,
        indexed.withColumn("batch", _explode_range(n_batches)),
        "segment",
        "batch",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


class BlockIndex:
    """Forward index and per-component min/max bounds for blocks of consecutive ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        rows = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._is_padding = rows >= len(ids)
        self._ids = ids.take(rows, mode="clip")
        self._forward = vectors.take(rows, axis=0, mode="clip")
        # A negative query weight scores highest on the minimum value, so store a bound per sign.
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = _MISSING_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` vectors, excluding its own id.

        Vectors that score below a query's threshold may be omitted.
        """
        upper_bounds = np.hstack([queries, -queries]).clip(min=0) @ self._maxima.T
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _MISSING_SCORE)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            min_scores = np.maximum(top_scores[:, -1], thresholds)
            active = active[
                upper_bounds[active, next_blocks[active]] >= min_scores[active]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            scores = np.einsum("qrc,qc->qr", self._forward[blocks], queries[active])
            scores[
                self._is_padding[blocks]
                | (self._ids[blocks] == query_ids[active, None])
            ] = _MISSING_SCORE
            has_candidate = scores.max(axis=1) >= min_scores[active]
            rows = active[has_candidate]
            ids = np.hstack([top_ids[rows], self._ids[blocks[has_candidate]]])
            scores = np.hstack([top_scores[rows], scores[has_candidate]])
            order = np.lexsort([ids, -scores])[:, :k]
            top_ids[rows] = np.take_along_axis(ids, order, axis=1)
            top_scores[rows] = np.take_along_axis(scores, order, axis=1)
        return top_ids, top_scores


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _stage_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return (
        materialize(df, "vectors")
        .dropna()
        .where(forall("vector", lambda x: x.isNotNull()))
    )


def _search_tile(
    batch: pa.Table, segment: pa.Table, k: int, block_rows: int
) -> pa.Table:
    query_ids = batch["vec_id"].to_numpy()
    thresholds = batch["floor"].fill_null(_MISSING_SCORE).to_numpy()
    ids = np.zeros((len(batch), k), np.int64)
    scores = np.full((len(batch), k), _MISSING_SCORE)
    if len(batch) and len(segment):
        lists = pa.concat_arrays([*batch["vector"].chunks, *segment["vector"].chunks])
        queries, vectors = np.split(_to_padded_matrix(lists), [len(batch)])
        max_abs = [
            np.abs(matrix, dtype=float).max(axis=0) for matrix in (queries, vectors)
        ]
        if max_abs[0] @ max_abs[1] >= 2.0**63:
            raise OverflowError(
                "Scores of these vectors may not fit in 64 bits; scale them down."
            )
        index = BlockIndex(segment["vec_id"].to_numpy(), vectors, block_rows)
        step = max(_COMPONENTS_PER_STEP // (block_rows * vectors.shape[1]), 1)
        for rows in (
            slice(start, start + step) for start in range(0, len(batch), step)
        ):
            ids[rows], scores[rows] = index.search(
                query_ids[rows], queries[rows], k, thresholds[rows]
            )
    results = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": ids.ravel(),
        "score": scores.ravel(),
    }
    return pa.table(results).filter(scores.ravel() != _MISSING_SCORE)


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    lengths = np.diff(get_list_offsets(lists))
    matrix = np.zeros((len(lists), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
