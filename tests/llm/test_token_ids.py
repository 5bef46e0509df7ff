"""Token ids of unusual texts, made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quiver.llm import packing


def test_special_tokens_and_very_long_white_space(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["one <|endoftext|> two", "a" + " " * 1_000_000 + "b", "a" + "\n " * 4_999 + "b", "a <|endoftext| b", "plain"]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                        os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = [np.array(full.encode(t, add_special_tokens=False).ids + [0], "<u4") for t in texts]
    assert 50256 in ids[0]
    assert {(r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == {
        (i, start, length, zlib.crc32(x[start:start + length].tobytes()))
        for i, x in enumerate(ids) for start, length in packing.cut(len(x), packing.SEQUENCE_TOKENS)}
