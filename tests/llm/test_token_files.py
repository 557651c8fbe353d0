import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriescast.llm import tokens
from seriescast.llm.jobs import load_corpus_encoder, stored_token_ids
from seriescast.llm.planes import PlaneFormat, PlaneReader, PlaneWriter
from seriescast.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table,
)

# Characters that normalization composes, decomposes, reorders or drops.
EDGE_CASE_FRAGMENTS = [*"aJΣİß's1. \n\x1c\x85  ̣́̌̈́क़가😀", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.Encoder(tokenizer.to_str(), 1)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def serialize_byte_planes(ids, plane_format):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, plane_format)
    for chunk in np.array_split(np.array(ids, np.uint32), 3):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_word_cache_does_not_change_token_ids(encoder, token_ids, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 50)
    for seed in range(5):
        assert encode_texts(encoder, [generate_text(seed, 200), None]) == [
            token_ids(generate_text(seed, 200)),
            [1],
        ]


def test_whitespace_preserving_tokenizer_skips_word_splitting():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*reference_tokenizer.encode(text or "").ids, 7] for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(tokens.Encoder(tokenizer_json, 7), EDGE_CASE_TEXTS) == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_plane_file_round_trips_any_range(ids, ids_per_block, plane_bits, data):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_byte_planes(ids, PlaneFormat(ids_per_block, plane_bits))
        )
    )
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert reader.read(start, end - start) == np.array(ids[start:end], "<u4").tobytes()
    assert reader.read(0, len(ids)) == np.array(ids, "<u4").tobytes()


def test_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(0).integers(0, 50_000, 200_000).astype("<u4")
    assert len(serialize_byte_planes(ids, PlaneFormat())) < 0.9 * len(
        zstandard.compress(ids.tobytes(), 1)
    )


def test_reader_rejects_truncated_corrupt_and_out_of_range_reads():
    content = serialize_byte_planes(range(1000), PlaneFormat())
    with pytest.raises(ValueError, match="no complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))
    # Deliberately corrupt one byte of the first zstd frame.
    corrupted = content[:40] + bytes([content[40] ^ 1]) + content[41:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(corrupted)).read(0, 1)
    with pytest.raises(IndexError):
        PlaneReader(pa.BufferReader(content)).read(999, 2)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, token_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -2),
        (7, "twice"),
        (7, "twice"),
        (2**62, generate_text(1, 200_000)),
    ]
    rows.append((None, "last"))
    output_dir = str(tmp_path / "token files")
    docs = make_documents_df(spark, rows[::-1], "file", "ids")
    write_token_files(
        docs, output_dir, load_corpus_encoder(spark), PlaneFormat(1000, plane_bits=1)
    )
    # Simulate a partial file left behind by a failed task.
    Path(output_dir, "planes", "0000000000-lost.planes").write_bytes(b"half")
    result = (
        read_token_files(read_token_index(spark, output_dir), output_dir)
        .orderBy("start")
        .collect()
    )
    expected = [token_ids(text) for _, text in rows]
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == expected
    assert [row.start for row in result] == [
        0,
        *itertools.accumulate(map(len, expected[:-1])),
    ]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), load_corpus_encoder(spark)
    )
    assert (
        read_token_files(
            read_token_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )


def test_job_matches_reference_encoding(spark, data_dir, token_ids):
    expected, start = [], 0
    for row in sorted(read_table(data_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(token_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_token_ids(spark, data_dir).collect())) == expected
