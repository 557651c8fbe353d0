import zlib

import numpy as np
import pytest

from seriescast.llm.jobs import document_languages
from seriescast.llm.language import LanguageSpec, fit_language_model, identify_languages
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
)

# Three synthetic languages; the last is a minority class.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "ta"),
    "bb": ("sch", "ung", "ber", "ne", "ta"),
    "cc": ("да", "не", "по", "ми", "то"),
}
LANGUAGE_SIZES = {"aa": 150, "bb": 60, "cc": 4}
SPEC = LanguageSpec(feature_bits=14, examples_per_language=40, shard_examples=30)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_text(seed, 30, SYLLABLES[lang]), lang)
        for lang, size in LANGUAGE_SIZES.items()
        for seed in range(size)
    ]
    edge_cases = [
        (None, None, "dd"),
        (0, "12 34", "dd"),
        (1, "kalo", None),
        rows[0],
        rows[0],
    ]
    return make_documents_df(spark, rows + edge_cases)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, SPEC)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n_words, generate_text(1000 + n_words, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n_words in (4, 9, 50, 200_000)
    ]
    result = identify_languages(
        make_documents_df(spark, rows, "score", "lang_pred"), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)
    assert preserves_conflicting_columns(result)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in (None, "", " ", "12, 3!", "😀", None)]
    result = identify_languages(make_documents_df(spark, rows), model).collect()
    assert [(row.lang_pred, row.score) for row in result] == [("und", 0)] * 6


def test_model_is_sparse_calibrated_and_independent_of_partitioning(examples, model):
    n_seen_features = np.count_nonzero(model.idf < model.idf.max())
    assert 0 < np.count_nonzero(model.weights) < n_seen_features * len(model.languages)
    assert 1 / 16 < model.temperature < 16 and model.temperature != 1
    refit_model = fit_language_model(examples.repartition(5), SPEC)
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-5)


def test_downsampled_language_is_predicted_with_similar_confidence(spark):
    # Every text includes words from the majority language, which the model must not learn as
    # features of the minority language.
    def mixed_text(seed, lang):
        return f"{generate_text(seed, 20, SYLLABLES[lang])} {generate_text(-seed, 10, SYLLABLES['aa'])}"

    sizes = {"aa": 3000, "bb": 150}
    rows = [
        (n, mixed_text(n, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    model = fit_language_model(
        make_documents_df(spark, rows), LanguageSpec(examples_per_language=150)
    )
    unseen_df = make_documents_df(
        spark, [(n, mixed_text(n, lang), lang) for lang in sizes for n in (4000, 4001)]
    )
    correct_df = identify_languages(unseen_df, model).where("lang = lang_pred")
    scores = [row.score for row in correct_df.collect()]
    assert len(scores) == 4 and max(scores) - min(scores) < 0.05


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []), SPEC)
    assert (
        identify_languages(make_documents_df(spark, [(1, "kalo")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_rejects_too_many_languages(examples):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(examples, LanguageSpec(max_languages=2))


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(data_dir, "documents")}
    result = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    accuracy = np.mean(
        [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    )
    assert accuracy > 0.97
    assert abs(np.mean([row.score for row in result if row.held_out]) - accuracy) < 0.05
