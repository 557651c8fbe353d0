"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from seriescast.filesystem import FileSystem
from seriescast.llm.batches import get_list_offsets, offsets, broadcast_per_worker
from seriescast.llm.words import split_words

# Token id columns are binary, with four little-endian bytes per id.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger than the default batch size, because every batch requires a full scan of the word cache.
ENCODE_BATCH_BYTES = 4 << 20

_KNOWN_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's a  probe:\tCafé 12,\r\nprobe a\x0b\x0cprobe. "


class Encoder:
    """Tokenize texts and append ``end_id`` to each.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once
    and cached, which is several times faster. This is detected by encoding a probe text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encoding(word).ids
        ]
        self._is_wordwise = per_word_ids == self._encoding(_PROBE_TEXT).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        if self._is_wordwise:
            words, text_offsets = split_words(texts)
            id_lists = self._word_ids(words)
            text_offsets = get_list_offsets(id_lists)[text_offsets]
        else:
            id_lists = [self._encoding(text or "").ids for text in texts.to_pylist()]
            id_lists = pa.array(id_lists, pa.list_(pa.uint32()))
            text_offsets = get_list_offsets(id_lists)
        ids = np.insert(id_lists.flatten().to_numpy(), text_offsets[1:], self._end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), text_offsets + np.arange(
            len(text_offsets)
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # Look up the cached words in the batch's words to avoid a large, long-lived hash table.
        match_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = (
            self._known["ids"].filter(match_indices.is_valid()).combine_chunks()
        )
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_ids = self._new_ids(distinct_words.take(miss_indices))
        new_entries = pa.table(
            {"word": distinct_words.take(miss_indices), "ids": new_ids}
        )
        self._known = pa.concat_tables([self._known, new_entries])[-_KNOWN_WORDS:]
        positions = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([cached_ids, new_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )

    def _new_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, mapping tokens back to words by their character offsets."""
        word_starts = offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = [np.empty(0, np.uint32)]
        token_starts = [np.empty(0, int)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoding = self._encoding(
                " ".join(words[start : start + _WORDS_PER_CALL].to_pylist())
            )
            ids.append(np.array(encoding.ids, np.uint32))
            token_starts.append(
                word_starts[start]
                + np.array([span[0] for span in encoding.offsets], int)
            )
        list_offsets = np.searchsorted(np.concatenate(token_starts), word_starts)
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), np.concatenate(ids)
        )

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file at ``path`` and return a callable that gives tasks the encoder."""
    return broadcast_per_worker(
        spark, Encoder, FileSystem(spark, path).read_text(path), end_id
    )


def to_binary_id_column(ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``ids`` between consecutive ``row_offsets`` as a binary column."""
    byte_offsets = pa.array(
        row_offsets * TOKEN_ID_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )
