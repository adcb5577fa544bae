"""Byte-pair encoding against the tiktoken library, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from trackwash.llm import byte_pairs
from trackwash.llm.tokens import tokenizer_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    words = byte_pairs.load_byte_pairs(ranks).ranks
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=words, special_tokens={})


def _texts():
    rng = random.Random(3)
    symbols = "' sstmdrevl'\n\t  aé日1½!\x00 \x1c　\U00013460"
    texts = ["".join(rng.choice(symbols) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    long = ["ab" * 3000, "x" * 20_000, "".join(rng.choice("abcdeth") for _ in range(5000)), " " * 5000, "<|endoftext|>'"]
    return texts + long + ["we'll they've 'tis I'm\n's"]


def test_ids_equal_those_of_the_library(ranks, plain):
    texts = _texts()
    for text, ids in zip(texts, byte_pairs.load_byte_pairs(ranks).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text), text


def test_forgotten_slices_are_encoded_again(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_SLICES", 3)
    pairs = byte_pairs.BytePairs(ranks)
    assert pairs.encode(["a few words", "and more"]) == pairs.encode(["a few words", "and more"])


def test_rows_of_every_kind_come_back(spark, ranks, plain):
    texts = [None, "", "same", "same", " \n ", "日本 it's\u0000 é" * 9, "word " * 50_000]
    table = spark.createDataFrame([*((i, t, "clash") for i, t in enumerate(texts)), (None, "x", None)], "doc_id long, text string, ids string")
    tokens = byte_pairs.encode_texts(table, ranks).cache()
    found = {r.doc_id: r for r in byte_pairs.decode_texts(tokens, ranks).collect()}
    for i, text in [*enumerate(texts), (None, "x")]:
        assert bytes(found[i].decoded).decode() == (text or "")
        assert np.frombuffer(bytes(found[i].ids), "<u4").tolist() == plain.encode_ordinary(text or "")
    for first, end in ((0, 4), (3, 11), (7, 7), (200_000, None)):
        parts = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode_texts(tokens, ranks, first, end).collect()}
        assert parts == {i: (t or "").encode()[first:end] for i, t in [*enumerate(texts), (None, "x")]}
    assert byte_pairs.encode_texts(table.limit(0), ranks).count() == 0


def test_digests_of_whole_documents(spark, sf0001, plain):
    found = {r.doc_id: tuple(r)[1:] for r in byte_pairs.document_byte_pairs_job(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = plain.encode_ordinary(r.text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), (r.text or "").encode()))
        assert found[r.doc_id] == (len(ids), *digests)
