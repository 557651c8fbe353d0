import pytest

from seriescast.llm.example_weights import weighted_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicates,
    generate_text,
    with_conflicting_columns,
)

NEAR_DUPLICATE_TEXTS = make_near_duplicates(generate_text(1, 200), 2000)
SHARED_PREFIX_TEXTS = [
    f"{generate_text(2, 15)} {generate_text(seed, 300)}" for seed in range(100, 200)
]
LONG_TEXT = generate_text(3, 100_000)


@pytest.fixture(scope="module")
def total_weight(spark):
    rows = [
        (text, 1)
        for text in (
            *NEAR_DUPLICATE_TEXTS,
            *SHARED_PREFIX_TEXTS,
            *EDGE_CASE_TEXTS * 3,
            LONG_TEXT,
            LONG_TEXT,
        )
    ]
    rows += [
        (NEAR_DUPLICATE_TEXTS[0], 0),
        (NEAR_DUPLICATE_TEXTS[0], None),
        (NEAR_DUPLICATE_TEXTS[0], None),
    ]
    examples = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, kind int"), "weight", "n"
    )
    with weighted_examples(examples, "kind") as weighted_df:
        result = weighted_df.collect()
    assert len(result) == len(rows)
    return lambda texts, kind=1: sum(
        r.weight for r in result if r.kind == kind and r.text in texts
    )


def test_near_duplicates_are_downweighted(total_weight):
    assert 1 <= total_weight(set(NEAR_DUPLICATE_TEXTS)) < 3


def test_exact_duplicate_weights_sum_to_one(total_weight):
    assert all(
        total_weight({text}) == pytest.approx(1)
        for text in (*EDGE_CASE_TEXTS, LONG_TEXT)
    )


def test_texts_with_shared_prefix_or_different_label_are_not_duplicates(total_weight):
    assert total_weight(set(SHARED_PREFIX_TEXTS)) == len(SHARED_PREFIX_TEXTS)
    assert (
        total_weight({NEAR_DUPLICATE_TEXTS[0]}, 0),
        total_weight({NEAR_DUPLICATE_TEXTS[0]}, None),
    ) == (1, 2)


def test_empty_input_returns_empty_result_with_weight_column(spark):
    with weighted_examples(
        spark.createDataFrame([], "text string, kind int"), "kind"
    ) as weighted_df:
        assert (weighted_df.columns, weighted_df.count()) == (
            ["text", "kind", "weight"],
            0,
        )
