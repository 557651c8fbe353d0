"""Corpus jobs over a directory with ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Jobs with large outputs return a checksum instead, so that runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from seriescast.llm.block_search import quantize, search_top_k
from seriescast.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from seriescast.llm.language import fit_language_model, identify_languages
from seriescast.llm.main_text import extract_main_text
from seriescast.llm.packing import chunk_documents, pack_chunks
from seriescast.llm.simhash import find_near_duplicate_groups
from seriescast.llm.substrings import remove_repeated_passages
from seriescast.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from seriescast.llm.tokens import TOKEN_ID_DTYPE, Encoder, load_encoder
from seriescast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    join_labels,
    score_toxicity,
)
from seriescast.llm.words import normalize_whitespace, word_count
from seriescast.plans.tables import table
from seriescast.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Source weights at the start and end of training. They average 5, 2 and 1, and the mix shifts
# toward the low-weight sources.
SCHEDULES = ((5.5, 4.5), (2.0, 2.0), (0.5, 1.5))


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def load_corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Callable[[], Encoder]:
    """Load the corpus tokenizer from a local directory, which defaults to ``TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).absolute()
    return load_encoder(spark, f"file:{path}", EOS_TOKEN_ID)


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labeled ``docs``, excluding the holdout set."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(join_labels(docs, labels.where(~is_held_out())))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, joining its blocks with spaces."""
    pages = extract_main_text(table(spark, data_dir, "pages"))
    texts = pages.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return search_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = output or new_scratch_path(spark, "token-files")
    docs = table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, load_corpus_encoder(spark, tokenizer_dir))
    return read_token_files(read_token_index(spark, output_dir), output_dir).select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (word_count("text") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, ordered by its first curriculum position."""
    docs = table(spark, data_dir, "documents")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        table(spark, data_dir, "documents"), load_corpus_encoder(spark, tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
