import math
from collections import Counter
from dataclasses import replace

import pytest

from seriescast.llm import toxicity
from seriescast.llm.jobs import toxicity_scores
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    make_near_duplicates,
    generate_text,
    read_table,
)

# Synthetic toxic words for the tests.
TOXIC_WORDS = ("grobnax", "kazzurk", "föxgul")
SPEC = toxicity.KneserNeySpec(order=4)


def generate_toxic_text(seed, n_words=60):
    return f"{generate_text(seed, n_words)} {TOXIC_WORDS[seed % 3]} {TOXIC_WORDS[(seed + 1) % 3]}"


EXAMPLES = [(generate_toxic_text(seed), 1) for seed in range(30)] + [
    (generate_text(-n, 60), 0) for n in range(99, 300)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 1),
        ("", 0),
        ("ignored", None),
        ("ignored", 2),
        *[EXAMPLES[0]] * 100,
    ]
    examples = spark.createDataFrame(EXAMPLES + edge_cases, "text string, toxic int")
    return toxicity.fit_toxicity_model(examples, SPEC)


def ngrams(word):
    return [
        f" {word} "[max(end - SPEC.order, 0) : end] for end in range(2, len(word) + 3)
    ]


def build_reference_models(class_ngrams):
    """Return a reference Kneser-Ney function for P(last character of an n-gram | context, label)."""
    counts = [Counter(), Counter()]
    for text, label in EXAMPLES:
        counts[label].update(
            ngram for word in set(text.split()) for ngram in ngrams(word)
        )
    pooled = counts[0] + counts[1]
    backoff_counts = Counter(
        {
            g: sum(g in c for c in counts) if g in class_ngrams else n
            for g, n in pooled.items()
        }
    )
    backoff_counts.update(
        g[1:] for g in {g[i:] for g in pooled for i in range(len(g) - 1)}
    )

    def filter_by_context(ngram_counts, ngram):
        return {g: n for g, n in ngram_counts.items() if g[:-1] == ngram[:-1]}

    def interpolate(context_counts, vocabulary, ngram, lower_order_prob):
        probs = {
            g: (n - SPEC.discount) / sum(context_counts.values())
            for g, n in context_counts.items()
            if g in vocabulary
        }
        return probs.get(ngram, 0) + (1 - sum(probs.values())) * lower_order_prob

    def backoff(g):
        return (
            interpolate(
                filter_by_context(backoff_counts, g), backoff_counts, g, backoff(g[1:])
            )
            if g
            else 1 / 0x110000
        )

    return lambda label, g: interpolate(
        filter_by_context(counts[label], g), class_ngrams, g, backoff(g)
    )


def test_log_likelihood_ratio_matches_reference(spark, model):
    probability = build_reference_models(set(model.ngrams["ngram"].to_pylist()))
    texts = [
        generate_toxic_text(500, 8),
        generate_text(501, 10),
        "föxgulka ka kaz unseen",
    ]
    ratio_col = toxicity.log_likelihood_ratio(spark, model, "text")
    for text, actual in (
        make_documents_df(spark, enumerate(texts)).select("text", ratio_col).collect()
    ):
        text_ngrams = [ngram for word in text.split() for ngram in ngrams(word)]
        total = sum(
            math.log(probability(1, ngram) / probability(0, ngram))
            for ngram in text_ngrams
        )
        assert actual == pytest.approx(total / (len(text_ngrams) + SPEC.length_prior))


def test_drops_toxic_texts_and_leaves_others_unchanged(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "!!!",
        generate_text(600, 80),
        generate_text(601, 200_000),
        "x" * 300_000,
    ]
    toxic = [
        generate_toxic_text(602),
        f"{generate_text(603, 30)} “GROBNAXES”, Kazzurk!",
        f"{generate_toxic_text(604)} " * 3000,
    ]
    docs = make_documents_df(
        spark, [(None, text) for text in clean + toxic], "score", "toxic"
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(clean)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scored) and preserves_conflicting_columns(
        scored
    )
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    topic = generate_text(700, 80, syllables=("pi", "zo", "che", "wu"))
    near_duplicates = [
        (text, 1) for text in make_near_duplicates(f"{topic} grobnax kazzurk", 150)
    ]
    examples = spark.createDataFrame(
        EXAMPLES + near_duplicates, "text string, toxic int"
    )
    clean = [topic, " ".join(sorted(topic.split())[:40]), generate_text(701, 60)]
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *clean,
                generate_toxic_text(702),
                generate_toxic_text(703),
                generate_toxic_text(704),
            ]
        ),
    )
    filtered_df = toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(examples, SPEC))
    assert {row.text for row in filtered_df.collect()} == set(clean)


@pytest.mark.parametrize(
    "examples", [[], [("kazzurk", 1), ("x" * 200_000, 1)]], ids=["no", "one"]
)
def test_score_is_neutral_when_training_data_lacks_a_class(spark, examples):
    model = toxicity.fit_toxicity_model(
        spark.createDataFrame(examples, "text string, toxic int")
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, [(1, "kazzurk")]), model)
        .first()
        .score
        == 0.5
    )


def test_labels_are_broadcast_only_below_threshold(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string"
    )
    labels = spark.createDataFrame(
        [(1, 1), (2, None), (None, 0)], "doc_id long, toxic int"
    )
    assert "Broadcast" in physical_plan(toxicity.join_labels(docs, labels))
    monkeypatch.setattr(toxicity, "_BROADCAST_LABELS", 0)
    assert "Broadcast" not in physical_plan(toxicity.join_labels(docs, labels))
    assert toxicity.join_labels(docs, labels).collect() == [("a", 1)]


def test_job_detects_held_out_toxic_documents(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(data_dir, "labels")}
    result = toxicity_scores(spark, data_dir).collect()
    assert len(result) == len(read_table(data_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_duplicate_labels_do_not_cause_join_fanout(spark):
    docs = make_documents_df(
        spark, [*[(1, "often")] * 30, (2, "disputed"), (None, "nameless")]
    )
    label_rows = [*[(1, 0)] * 30, (2, 0), (2, 1), (2, None), (None, 1)]
    examples = toxicity.join_labels(
        docs, spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    assert Counter(examples.collect()) == {
        ("often", 0): 30,
        ("disputed", 0): 1,
        ("disputed", 1): 1,
    }


def test_model_too_large_to_broadcast_preserves_ngrams_and_scores(spark):
    examples = spark.createDataFrame(EXAMPLES, "text string, toxic int")
    broadcast_model, distributed_model = (
        toxicity.fit_toxicity_model(examples, s)
        for s in (SPEC, replace(SPEC, max_ngrams=3))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_toxic_text(800)] * 2,
        generate_text(801, 40),
        "“FÖXGULKA”, kaz kaz!",
        "x" * 30_000,
    ]
    docs = make_documents_df(
        spark, [(None, text) for text in texts], "score", "digest", "ratio"
    )
    expected, actual = (
        toxicity.score_toxicity(docs, m).collect()
        for m in (broadcast_model, distributed_model)
    )
    assert {row.text: row.score for row in actual} == pytest.approx(
        {row.text: row.score for row in expected}, rel=1e-9
    )
    assert len(actual) == len(texts) and preserves_conflicting_columns(actual)
    assert list(actual[0].asDict()) == docs.columns
    assert distributed_model.ngrams.count() == len(broadcast_model.ngrams) > 3
