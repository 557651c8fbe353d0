import random

import pytest

from seriescast.llm.jobs import repeated_passages
from seriescast.llm.jobs_sql import REPEATED_PASSAGES
from seriescast.llm.substrings import WindowSpec, remove_repeated_passages
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)


def reference_remove_substrings(texts, window_size):
    seen = set()
    for text in texts:
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        yield sorted(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize(
    "spec", [WindowSpec(6, 2, 60), WindowSpec(5, 5, 1), WindowSpec(70, 1)]
)
def test_removed_spans_match_brute_force_on_small_vocabulary(spark, spec):
    rng = random.Random(0)
    # The anagrams cause hash collisions, so their windows can only be distinguished by comparing words.
    words = ["ab ", "ba\n", "é\t", "Ab  "]
    texts = ["".join(rng.choices(words, k=rng.randrange(90))) for _ in range(40)]
    texts += ["la " * 200, "tick tock " * 80, texts[3] + texts[4], texts[3] + texts[4]]
    result = remove_repeated_passages(make_documents_df(spark, enumerate(texts)), spec)
    actual = [
        (
            [pos for start, end in row.removed for pos in range(start, end)],
            split_words(row.text),
        )
        for row in sorted(result.collect())
    ]
    assert actual == list(reference_remove_substrings(texts, spec.window_words))


def test_handles_edge_case_rows(spark):
    passage = generate_text(0, 20)
    long_text = generate_text(1, 150_000)
    cases = [
        *[(doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (-5, f" {passage}\n", f" {passage}\n"),
        (10, f"A\tb {passage}\n\nc  d\n", "A\tb c  d\n"),
        (11, passage, ""),
        (12, passage.rsplit(" ", 1)[0], passage.rsplit(" ", 1)[0]),
        (13, f"{long_text} {passage} end", f"{long_text} end"),
        *[(14, generate_text(2, 30), generate_text(2, 30))] * 2,
        (14, f"x {passage}", "x "),
        (None, f"{generate_text(2, 30)} y", "y"),
    ]
    docs = make_documents_df(spark, [case[:2] for case in cases], "removed")
    result = remove_repeated_passages(docs).collect()
    expected = [(doc_id, expected_text) for doc_id, _, expected_text in cases]
    assert sorted((row[:2] for row in result), key=repr) == sorted(expected, key=repr)
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, REPEATED_PASSAGES)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_passages(spark, data_dir).toArrow(), expected)
