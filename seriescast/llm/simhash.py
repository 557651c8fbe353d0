"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks, so they share a bucket for
some combination of blocks (Manku, Jain and Das Sarma, 2007). Only distinct fingerprints are bucketed,
so exact duplicates add no comparisons. Oversized buckets are split the same way on the bits that
still vary within them, which bounds the comparisons per bucket without losing any edges.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from seriescast.llm.batches import get_list_offsets, slice_by_size, make_text_udf
from seriescast.llm.components import connected_components
from seriescast.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    first_row_per_group,
    materialize,
)
from seriescast.llm.words import to_space_delimited_bytes, split_words

_FINGERPRINT_BITS = 64
_FINGERPRINTS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class SimHashSpec:
    """SimHash settings. ``blocks`` and ``bucket_size`` affect only work distribution, not results.

    Six blocks give twenty buckets per fingerprint, with keys of about 32 bits. Unrelated documents
    then rarely share a bucket until the corpus reaches billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    blocks: int = 6
    bucket_size: int = 1024

    def __post_init__(self):
        if not 0 <= self.max_distance < self.blocks <= _FINGERPRINT_BITS:
            raise ValueError(
                "There must be more blocks than bits that may differ, and at most 64."
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "Buckets cannot be split below 2 ** max_distance fingerprints."
            )


def simhash(text: Column | str, spec: SimHashSpec = SimHashSpec()) -> Column:
    """Compute the 64-bit SimHash: the bitwise majority of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle,
    and a text that is null or has no words gets the fingerprint 0.
    """
    return make_text_udf(functools.partial(_compute_fingerprints, spec), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints within ``max_distance`` of each other, so all
    texts without words share a group. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", spec).alias("fingerprint")), "simhashes"
    )
    groups = _cluster_fingerprints(fingerprints, col("doc_id"), spec)
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Keep one unmodified row per group, the one with the smallest id, even if rows or ids are duplicated."""
    fingerprints = materialize(
        docs.select(*doc_key_columns(), simhash("text", spec).alias("fingerprint")),
        "simhashes",
    )
    canonical_keys = (
        _cluster_fingerprints(fingerprints, struct(*DOC_KEY), spec)
        .where("fingerprint = root")
        .select("first.*")
    )
    canonical_rows = docs.select(*doc_key_columns(), struct("*").alias("row")).join(
        canonical_keys, [*DOC_KEY], "left_semi"
    )
    return first_row_per_group(canonical_rows, DOC_KEY, DOC_KEY).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, spec: SimHashSpec = SimHashSpec()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all close pairs."""
    block_masks = [
        sum(1 << bit for bit in range(i, _FINGERPRINT_BITS, spec.blocks))
        for i in range(spec.blocks)
    ]
    block_combinations = itertools.combinations(
        block_masks, spec.blocks - spec.max_distance
    )
    masks = (
        np.array([sum(combination) for combination in block_combinations], np.uint64)
        .view(np.int64)
        .tolist()
    )
    members = _assign_buckets(
        fingerprints, array(*[lit(mask).cast("bigint") for mask in masks])
    )
    bucket_dfs = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized_buckets = materialize(
            bucket_stats.where(col("size") > spec.bucket_size), "crowded-buckets"
        )
        bucket_dfs.append(
            members.join(oversized_buckets, "bucket", "left_anti")
            .groupBy("bucket")
            .agg(collect_list("fingerprint").alias("members"))
        )
        if oversized_buckets.isEmpty():
            break
        rebucketed = _assign_buckets(
            members.join(oversized_buckets, "bucket"),
            _refine_masks(spec.max_distance + 1),
        )
        members = materialize(rebucketed.distinct(), "split-buckets")
    candidate_buckets = functools.reduce(DataFrame.unionByName, bucket_dfs).where(
        size("members") > 1
    )
    verify_pairs = functools.partial(_verify_candidate_pairs, spec.max_distance)
    return candidate_buckets.select("members").mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, doc_key: Column, spec: SimHashSpec
) -> DataFrame:
    """Map each distinct fingerprint to its group's ``root`` fingerprint and smallest ``doc_key`` (``first``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("own")),
        "fingerprints",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, spec)
    ).toDF("fingerprint", "root")
    clustered = distinct_fingerprints.join(roots, "fingerprint", "left")
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    min_keys = materialize(
        clustered.groupBy("root").agg(F.min("own").alias("first")), "group-names"
    )
    return clustered.join(min_keys, "root").select("fingerprint", "root", "first")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucket_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select("fingerprint", bucket_key.alias("bucket"))


def _refine_masks(n_blocks: int) -> Column:
    """Return ``n_blocks`` masks, each covering a bucket's constant bits plus one block of its ``varying`` bits."""
    bits = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(block_index: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block_index)
        return aggregate(
            block_bits, bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_blocks)))


def _compute_fingerprints(spec: SimHashSpec, texts: pa.Array) -> np.ndarray:
    words, doc_offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_space_delimited_bytes(words)
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row in np.flatnonzero(np.diff(doc_offsets)):
        word_offsets = byte_offsets[
            doc_offsets[row] : doc_offsets[row + 1] + 1
        ].tolist()
        shingle_spans = zip(
            word_offsets, word_offsets[min(spec.shingle_words, len(word_offsets) - 1) :]
        )
        hashes = [
            xxhash.xxh64_intdigest(data[start : end - 1], spec.seed)
            for start, end in shingle_spans
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return np.packbits(majority_bits).view(">i8").astype(np.int64)


def _verify_candidate_pairs(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket, emitting at most one edge per fingerprint per slice."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(get_list_offsets(batch["members"])), _FINGERPRINTS_PER_SLICE
        ):
            buckets = batch["members"][row_slice]
            fingerprints = buckets.flatten().to_numpy()
            bucket_offsets = get_list_offsets(buckets)
            distinct_fingerprints, node_ids = np.unique(
                fingerprints, return_inverse=True
            )
            roots = np.arange(len(distinct_fingerprints))
            bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
            left = np.arange(len(fingerprints))
            for shift in range(1, np.diff(bucket_offsets).max()):
                left = left[left + shift < bucket_ends[left]]
                hamming_distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + shift]).view(np.uint64)
                )
                matches = left[hamming_distances <= distance]
                roots = _union_components(
                    roots, node_ids[matches], node_ids[matches + shift]
                )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {
                    "a": distinct_fingerprints[is_non_root],
                    "b": distinct_fingerprints[roots[is_non_root]],
                }
            )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
