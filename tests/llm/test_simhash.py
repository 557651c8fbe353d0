import itertools
import random

import numpy as np
import pytest
import xxhash

from seriescast.llm import simhash
from seriescast.llm.components import connected_components
from seriescast.llm.jobs import near_duplicates
from tests.helpers import list_scratch_folders
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    split_words,
)

BASE_TEXT = generate_text(0, 3000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, BASE_TEXT + " end"),
    (11, BASE_TEXT.upper()),
    (11, BASE_TEXT.upper()),
    (None, BASE_TEXT),
    (12, generate_text(1, 100_000)),
    (12, generate_text(2, 50)),
    (None, generate_text(3, 50)),
]


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_clusters(fingerprints):
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 3]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (7, 7),
        (100, 199),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(100)]
    edges_df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    components = reference_connected_components(itertools.chain(*edges), edges)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    scratch_before = list_scratch_folders(spark)
    assert sorted(connected_components(edges_df).collect()) == expected
    assert len(list_scratch_folders(spark) - scratch_before) == 1


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 6)) for _ in range(500)]
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.build_fingerprint_edges(
        fingerprints_df, simhash.SimHashSpec(blocks=4, bucket_size=40)
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_hamming_clusters(fingerprints)


def test_groups_edge_case_rows(spark):
    result = simhash.find_near_duplicate_groups(
        make_documents_df(spark, ROWS, "fingerprint")
    ).collect()
    group_ids = [0, 0, 0, 3, 4, 5, 10, 10, 10, 10, 12, 12, None]
    expected = [
        (doc_id, reference_fingerprint(text), group_id)
        for (doc_id, text), group_id in zip(ROWS, group_ids)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_group(spark):
    deduplicated = simhash.drop_near_duplicates(
        make_documents_df(spark, ROWS, "fingerprint")
    ).collect()
    expected = [ROWS[index] for index in (0, 3, 4, 5, 6, 10, 11, 12)]
    assert sorted((row[:2] for row in deduplicated), key=repr) == sorted(
        expected, key=repr
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("settings", [{"blocks": 3}, {"bucket_size": 7}])
def test_rejects_settings_that_would_miss_edges(settings):
    with pytest.raises(ValueError):
        simhash.SimHashSpec(**settings)


def test_job_matches_all_pairs_comparison(spark, data_dir):
    docs = read_table(data_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    clusters = reference_hamming_clusters(fingerprints.values())
    assert sorted(near_duplicates(spark, data_dir).collect()) == [
        (
            doc_id,
            f"{value:016x}",
            min(min_doc_ids[member] for member in clusters[value]),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]
