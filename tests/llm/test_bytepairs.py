"""Token ids against tiktoken, and the way back to the text."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quiver.llm import bytepairs

# how tiktoken is told to cut a text with this vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# made-up texts: control characters, long words on both sides of the limit, rare white space, names of special tokens
TEXTS = ["", " ", "We'll see it's 2027.", "a\x00b \x00\x1c c　 x\r\n\n y ", "ab" * 240, "ab" * 260, "ñ" * 3000,
         "漢字かな交じり文。" * 9, "<|endoftext|> 👩‍👩‍👧 é", "the the the " * 2000]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=bytepairs.read_ranks(ranks), special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return bytepairs.Encoder(ranks)


def test_ids_equal_the_reference(encoder, reference):
    assert [ids.tolist() for ids in encoder.encode(TEXTS)] == [reference.encode_ordinary(text) for text in TEXTS]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), min_size=1, max_size=5))
def test_ids_of_any_text_equal_the_reference(encoder, reference, texts):
    assert [ids.tolist() for ids in encoder.encode(texts)] == [reference.encode_ordinary(text) for text in texts]


def test_forgotten_words_are_merged_again(encoder):
    before = encoder.encode(TEXTS)
    encoder.forget()
    assert all(map(np.array_equal, before, encoder.encode(TEXTS)))


def test_documents_decode_to_their_texts(spark, scratch, ranks, reference):
    rows = [*enumerate(TEXTS), (50, None), (50, "twice"), (50, "twice")]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, bytepairs.tokenized_documents(spark, scratch, os.path.dirname(ranks)).collect()))
    want = []
    for doc, text in rows:
        ids = reference.encode_ordinary(text or "")
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want)


def test_other_columns_stay(spark, ranks):
    docs = spark.createDataFrame([("a b", "old", 1)], "text STRING, tokens STRING, decoded INT")
    assert bytepairs.encode(docs, ranks).columns == ["text", "decoded", "tokens"]
    assert bytepairs.decode(bytepairs.encode(docs, ranks), ranks).first()["decoded"] == b"a b"
    assert bytepairs.encode(docs.limit(0), ranks).count() == 0
