"""Identifiers behind words of running text; all personal data is made up for the test."""

from __future__ import annotations

import time

from quiver.llm import pii


def test_identifiers_in_prose_are_masked(spark):
    rows = [(i, f"please call me on +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows += [(100 + i, f"we met on 2020-{10 + i}-05") for i in range(30)]
    rows += [(90, "You can call me on ext-77x12.")]
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert masked[0] == "please call me on [phone] today"
    assert masked[90] == "You can call me on [identifier]."
    assert all(masked[i] == text for i, text in rows if i >= 100)


def test_long_texts_without_spaces_take_linear_time(spark):
    texts = ["a-" * 200_000, "a:" * 200_000, "account no: X1234567 " + "b" * 200_000]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    started = time.monotonic()
    assert pii.with_personal_data(docs).count() == 3
    assert time.monotonic() - started < 60
