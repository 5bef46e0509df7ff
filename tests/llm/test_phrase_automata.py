"""The automata decide which passages are compared, on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quiver.llm import passages
from quiver.llm.words import buffer, split_words

TEXT = " ".join(f"w{i}" for i in range(30))


def test_every_place_of_a_phrase_is_found():
    words = split_words(*buffer(pa.array([TEXT, "x " + TEXT, None, "w3 w4"])))
    _, _, phrases = passages.windows(words)
    assert np.flatnonzero(passages.locate(words, phrases[3:4])).tolist() == [3, 34]
    assert not passages.locate(words, phrases[:0]).any()


def test_nothing_is_removed_where_the_automata_find_nothing(spark):
    docs = pa.table({"doc_id": [1, 2], "row_key": [0, 0], "text": [TEXT, TEXT]})
    _, named, phrases = passages.windows(split_words(*buffer(docs["text"].combine_chunks())))
    known = pa.table({"phrase": phrases[named].view(np.int64)})
    assert passages._candidates(docs, known)["repeats"].to_pylist().count(True) == 1
    assert passages._candidates(docs, known.slice(0, 0)).num_rows == 0
