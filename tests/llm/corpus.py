"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS\x0c",
    "no break ÄÖ 日本語 😀 \x00 İx",
]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row doc variant key draw rank _rank _range start marks cut first root bucket words size before"
    " place segment label a.b"
).split()


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "vo", "ri", "be", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_near_duplicates(text, count):
    """Return ``count`` variants of ``text``, each with one word replaced by a unique word."""
    words = text.split()
    edits = ((n, n % len(words)) for n in range(count))
    return [" ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]]) for n, pos in edits]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows, *extra_columns):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)), *extra_columns
    )


def with_conflicting_columns(df, *extra_columns):
    return df.repartition(3).withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
