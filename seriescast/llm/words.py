"""Split, count and hash words, defined as maximal runs of characters other than ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from seriescast.llm.batches import get_list_offsets, offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim. A null text becomes an empty string."""
    return coalesce(trim(regexp_replace(text, _WHITESPACE_PATTERN, " ")), lit(""))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all ``texts`` as a flat array, and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return parts.flatten().filter(is_word), offsets(is_word)[get_list_offsets(parts)]


def to_space_delimited_bytes(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return ``words`` as UTF-8 bytes with a space after each word, and their byte offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
    word_offsets = offsets(pc.binary_length(words).to_numpy() + 1)
    return (joined.as_buffer().to_pybytes() + b" ")[: word_offsets[-1]], word_offsets


def hash_shingles(words: pa.Array, shingle_size: int) -> np.ndarray:
    """Hash every run of ``shingle_size`` consecutive words. A word and its anagrams collide."""
    data, word_offsets = to_space_delimited_bytes(words)
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    word_hashes = np.add.reduceat(
        byte_hashes[np.frombuffer(data, np.uint8)], word_offsets[:-1]
    )
    hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[i : i + len(hashes)]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit ``values``."""
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
