"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the
last return only the columns of ``documents``. Stage outputs are checkpointed as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. Nulls, duplicate rows
and empty tables are handled as documented by the operators in ``seriescast.llm``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from seriescast.llm.curriculum import build_curriculum, assign_schedules_round_robin
from seriescast.llm.frames import row_order_id
from seriescast.llm.jobs import (
    SCHEDULES,
    load_corpus_encoder,
    fit_corpus_toxicity_model,
)
from seriescast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks_in_order,
)
from seriescast.llm.simhash import drop_near_duplicates
from seriescast.llm.substrings import remove_repeated_passages
from seriescast.llm.toxicity import drop_toxic
from seriescast.llm.words import WORD_PATTERN
from seriescast.plans.tables import table
from seriescast.workspace import RollingCheckpoint, scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Nothing is dropped unless both classes have labels."""
    return drop_toxic(docs.select(*COLUMNS), fit_corpus_toxicity_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-duplicate and empty documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that lose all their words."""
    cleaned = remove_repeated_passages(docs.select(*COLUMNS))
    is_modified = size("removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered = cleaned.where(~is_modified | col("text").rlike(WORD_PATTERN))
    return filtered.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source mix, in training order."""
    return build_curriculum(
        docs.select(*COLUMNS), assign_schedules_round_robin(docs, SCHEDULES)
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, sequence and offset of each chunk, including for duplicate rows.

    Sequences are numbered in input row order, so training on them follows the curriculum.
    """
    ordered = docs.select("doc_id", "text", row_order_id(docs).alias("position"))
    chunks = chunk_documents(ordered, load_corpus_encoder(spark), keep=["position"])
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return pack_chunks_in_order(chunks, "position").drop("position")


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``.

    A stage's tables are deleted once the next stage is checkpointed, so only the result remains.
    """
    docs = table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for name, stage_fn in STAGES:
        docs = checkpoint.advance(name, stage_fn, spark, docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with scratch(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
