import itertools
from collections import Counter

import numpy as np
import pytest

from seriescast.llm.curriculum import (
    MixSpec,
    build_curriculum,
    assign_schedules_round_robin,
    plan_curriculum,
)
from seriescast.llm.jobs import source_mix
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    read_table,
    split_words,
)

SCHEDULES = {
    "early": [4.0, 0.0, 0.0],
    "late": [0.0, 4.0],
    None: [1.0, 1.0],
    "off": [0.0, 0.0],
}
ROWS = [
    (doc_id, "word " * (1 + doc_id % 7), None, source)
    for doc_id, source in zip(range(1500), itertools.cycle([*SCHEDULES, "unlisted"]))
]
ROWS += [(None, text, None, "late") for text in EDGE_CASE_TEXTS] + [
    ROWS[1],
    ROWS[1],
    ROWS[2],
]


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def schedules(spark):
    return spark.createDataFrame(
        list(SCHEDULES.items()), "source string, schedule array<double>"
    )


@pytest.fixture(scope="module")
def plan(spark, schedules):
    return plan_curriculum(
        make_documents_df(spark, ROWS), schedules, MixSpec(budget=0.9)
    ).collect()


def test_source_target_is_proportional_to_schedule_integral(plan):
    word_budget = 0.9 * sum(len(split_words(row[1])) for row in ROWS)
    shares = {"early": 0.25, "late": 0.5, None: 0.25, "off": 0, "unlisted": 0}
    assert len(plan) == len(ROWS)
    for source, share in shares.items():
        rows = [row for row in plan if row.source == source]
        assert rows[0].target == pytest.approx(share * word_budget)
        assert (
            abs(
                sum(row.size * len(row.positions) for row in rows) - share * word_budget
            )
            <= 1
        )
        assert np.ptp([len(row.positions) for row in rows if row.size]) <= 1
    assert all(row.positions == [] for row in plan if row.size == 0)


@pytest.mark.parametrize("moment", [0.1, 0.25, 0.5, 0.8, 1.0])
def test_cumulative_word_count_follows_schedule(plan, moment):
    expected_shares = {
        "early": 1 - max(1 - 2 * moment, 0) ** 2,
        "late": moment**2,
        None: moment,
    }
    for source, share in expected_shares.items():
        rows = [row for row in plan if row.source == source]
        cumulative_words = sum(
            row.size for row in rows for position in row.positions if position <= moment
        )
        assert cumulative_words == pytest.approx(share * rows[0].target, abs=7)


def test_mix_is_sorted_and_matches_plan_regardless_of_partitioning(
    spark, schedules, plan
):
    docs = make_documents_df(spark, ROWS[::-1], "position").repartition(5)
    mix_df = build_curriculum(docs, schedules, MixSpec(budget=0.9))
    rows = mix_df.collect()
    planned = Counter(
        (row.doc_id, position) for row in plan for position in row.positions
    )
    assert Counter((row.doc_id, row.position) for row in rows) == planned
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert preserves_conflicting_columns(rows)
    assert "rangepartitioning" in physical_plan(
        mix_df
    ) and "Python" not in physical_plan(mix_df)


def test_small_sources_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 9000, "é": 200_000, "😀": 0, None: 30_000}
    docs = make_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    plan = plan_curriculum(
        docs, assign_schedules_round_robin(docs, [(5, 5), (2, 2), (1, 1)])
    ).collect()
    targets = reference_targets(sizes, dict(zip(sizes, [5, 2, 1, 5, 2])))
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: len(row.positions) for row in plan} == dict(
        zip(sizes, [3, 3, 1, 0, 3])
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert (
        build_curriculum(docs, assign_schedules_round_robin(docs, [(1, 1)])).collect()
        == []
    )


def test_job_meets_every_target(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_table(data_dir, "documents")}
    result = source_mix(spark, data_dir).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in result:
        assert (
            row.size == len(split_words(docs[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[docs[row.doc_id]["source"]] += row.size
        sampled_words[docs[row.doc_id]["source"]] += row.taken
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    )
    assert sorted(row.doc_id for row in result) == sorted(docs)
    assert {docs[row.doc_id]["source"]: row.source_size for row in result} == sizes
    assert {docs[row.doc_id]["source"]: row.target for row in result} == pytest.approx(
        targets
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.1)
