from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from seriescast.workspace import write_and_reload
from tests.helpers import list_scratch_folders, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, make_documents_df, generate_text

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
STORY = generate_text(1000, 3000)
PASSAGE = generate_text(1001, 55)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(150)}
# The toxic words are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)} grobnax kazzurk" for doc_id in range(150, 190)
}
FILTER_CASE_DOCS = {
    200: STORY,
    201: STORY,
    202: f"{STORY} more",
    203: f"{generate_text(203, 40)} {PASSAGE}",
    204: f"{generate_text(204, 40)}\n{PASSAGE} end",
    205: PASSAGE,
    206: generate_text(206, 60_000),
    **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    None: generate_text(400, 30),
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    work_dir = tmp_path_factory.mktemp("pipeline")
    labels = [{"doc_id": i, "toxic": int(i in TOXIC_DOCS)} for i in range(180)]
    write_table(work_dir, "labels", labels, LABELS_SCHEMA)
    texts = [*(CLEAN_DOCS | TOXIC_DOCS | FILTER_CASE_DOCS).items(), (0, CLEAN_DOCS[0])]
    sources = {206: "big", **dict.fromkeys(range(0, 190, 2), "a")}
    rows = [(doc_id, text, None, sources.get(doc_id)) for doc_id, text in texts]
    docs = make_documents_df(spark, rows, "score", "removed", "position")
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        docs = write_and_reload(
            stage_fn(spark, docs, str(work_dir)), str(work_dir / name)
        )
        results[name] = docs.collect()
    return results


def test_intermediate_stages_return_document_schema(stages):
    assert all(
        list(rows[0].asDict()) == SCHEMA.names for rows in list(stages.values())[:-1]
    )


def test_removes_labeled_and_unlabeled_toxic_documents(stages):
    assert Counter(row.doc_id for row in stages["toxicity"]) == Counter(
        [0, *CLEAN_DOCS, *FILTER_CASE_DOCS]
    )


def test_removes_exact_and_near_duplicates(stages):
    expected_ids = [
        doc_id
        for doc_id in CLEAN_DOCS | FILTER_CASE_DOCS
        if doc_id not in (201, 202, 301, 302)
    ]
    assert Counter(row.doc_id for row in stages["simhash_near_dedup"]) == Counter(
        expected_ids
    )


def test_substring_dedup_keeps_only_first_occurrence(stages):
    expected = {
        row.doc_id: row.text
        for row in stages["simhash_near_dedup"]
        if row.doc_id != 205
    }
    expected[204] = f"{generate_text(204, 40)}\nend"
    assert {row.doc_id: row.text for row in stages["substring_dedup"]} == expected
    assert all(row.n_chars == len(row.text or "") for row in stages["substring_dedup"])


def test_source_mixing_upsamples_small_sources(stages):
    repeat_counts = Counter(
        row.doc_id for row in stages["source_mixing"] if row.source == "a"
    )
    assert set(repeat_counts.values()) == {3}
    assert set(stages["source_mixing"]) <= set(stages["substring_dedup"])


def test_packing_preserves_all_tokens(stages, token_ids):
    expected, packed = Counter(), Counter()
    for row in stages["source_mixing"]:
        expected[row.doc_id] += len(token_ids(row.text))
    for row in stages["best_fit_packing"]:
        packed[row.doc_id] += len(row.ids) // 4
    positions = {(row.sequence_id, row.offset) for row in stages["best_fit_packing"]}
    assert packed == expected and len(positions) == len(stages["best_fit_packing"])


@pytest.mark.parametrize("is_stored", [True, False])
def test_packing_preserves_mix_order(spark, tmp_path, is_stored):
    rows = [(doc_id, generate_text(doc_id, 1) + " a" * 1000) for doc_id in range(800)]
    docs = (
        make_documents_df(spark, rows)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    if is_stored:
        docs = write_and_reload(docs, str(tmp_path / "mix"))
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).toArrow()
    assert np.corrcoef(packed["doc_id"], packed["sequence_id"])[0, 1] > 0.95


def test_empty_corpus_writes_empty_output_and_cleans_up_scratch_dirs(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABELS_SCHEMA)
    scratch_before = list_scratch_folders(spark)
    corpus_pipeline.main(
        [write_table(tmp_path, "documents", [], SCHEMA), str(tmp_path / "out")]
    )
    sequences = spark.read.parquet(str(tmp_path / "out"))
    assert (sequences.columns[:2], sequences.count()) == (["sequence_id", "ids"], 0)
    assert list_scratch_folders(spark) == scratch_before
