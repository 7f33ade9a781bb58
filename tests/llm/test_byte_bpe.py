"""Token ids equal those of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from relaywatch.llm import byte_bpe

CODEC = byte_bpe.ByteBPE(byte_bpe.read_ranks())
TIKTOKEN = tiktoken.Encoding(
    "multi", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={}
)


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aehnt é.,!'s\n\t 　\x1c1٣日😀"), max_size=60))
def test_ids_equal_tiktoken(text):
    assert ids(CODEC.encode(text)) == TIKTOKEN.encode_ordinary(text)
    assert CODEC.decode(CODEC.encode(text)) == text.encode()


@pytest.mark.parametrize("text", ["a" * 50_000, "thereandthen" * 3000, " " * 5000 + "x", "it's we'll\r\n\r\n  ok"])
def test_long_pieces(text):
    assert ids(CODEC.encode(text)) == TIKTOKEN.encode_ordinary(text)


def test_documents(spark):
    texts = [None, "", "The cat sat. The cat sat.", "The cat sat. The cat sat.", "naïve 日本 " * 4000]
    docs = spark.createDataFrame(
        [(i, text, "x", 7) for i, text in enumerate(texts)], "doc_id long, text string, token_ids string, n_tokens int"
    )
    rows = {r.doc_id: r for r in byte_bpe.encode_corpus(docs).collect()}
    for i, text in enumerate(texts):
        expected = TIKTOKEN.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(expected)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(spark):
    assert byte_bpe.encode_corpus(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "one two", "kept")], "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_texts(df)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    assert ids(encoded.first().token_ids) == TIKTOKEN.encode_ordinary("one two")


def test_full_memory(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 1000)
    codec = byte_bpe.ByteBPE(byte_bpe.read_ranks())
    text = "thereand thenthe oneson thereand blees eranes thenthe thereand " * 20
    assert ids(codec.encode(text)) == TIKTOKEN.encode_ordinary(text)
    assert len(codec.ids_of) + len(codec.ids_of.older) <= 10
