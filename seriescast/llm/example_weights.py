"""Downweight exact and near duplicates so that each group counts as about one training example.

Each text gets a MinHash signature over its word shingles, so near duplicates share most of their
hashes. A text's duplicate count is estimated as the median number of texts sharing each of its
hashes. A quoted passage contributes too few hashes to shift that median.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from seriescast.llm.batches import make_text_udf
from seriescast.llm.words import mix64, hash_shingles, split_words
from seriescast.workspace import temporary

_NUM_MINHASHES = 9
_SHINGLE_WORDS = 5


@contextlib.contextmanager
def weighted_examples(examples: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield ``text``, ``label`` and ``weight`` for every row, materialized until the context exits.

    The weight is the inverse of the estimated number of copies with the same label. Texts that are
    null or too short to shingle match only exact duplicates, and unlabeled rows get weight 1.
    """
    row_id = monotonically_increasing_id().alias("key")
    with temporary(
        examples.select("text", col(label).alias("label"), row_id, _minhash_signature())
    ) as signatures:
        minhashes = signatures.select("key", "label", explode("probes").alias("probe"))
        median = get(sort_array(collect_list("count"), asc=False), _NUM_MINHASHES // 2)
        with temporary(
            minhashes.groupBy("label", "probe").count().where("count > 1")
        ) as shared_hashes:
            duplicate_counts = (
                minhashes.join(shared_hashes, ["label", "probe"])
                .groupBy("key")
                .agg(median.alias("n"))
            )
            with temporary(duplicate_counts.dropna()) as duplicate_counts:
                weight = (1 / coalesce("n", lit(1))).alias("weight")
                joined = signatures.join(duplicate_counts, "key", "left")
                yield joined.select("text", col("label").alias(label), weight)


def _minhash_signature() -> Column:
    full_text_hashes = array(
        *[xxhash64("text", lit(seed)) for seed in range(_NUM_MINHASHES)]
    )
    return coalesce(
        make_text_udf(_compute_minhashes, "array<bigint>")("text"), full_text_hashes
    ).alias("probes")


def _compute_minhashes(texts: pa.Array) -> list[list[int] | None]:
    words, doc_offsets = split_words(texts)
    if len(words) < _SHINGLE_WORDS:
        return [None] * len(texts)
    hashes = hash_shingles(words, _SHINGLE_WORDS).view(np.int64)
    # Multiplying by an odd number permutes the hashes, giving each MinHash its own permutation.
    multipliers = (
        mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)).view(np.int64) | 1
    )
    return [
        (
            np.outer(multipliers, hashes[start:end]).min(axis=1).tolist()
            if start < end
            else None
        )
        for start, end in zip(doc_offsets, doc_offsets[1:] - _SHINGLE_WORDS + 1)
    ]
