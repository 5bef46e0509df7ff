"""Near copies as the corpus pipeline drops them, on texts made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_copies_with_two_words_changed_are_dropped(spark):
    """They share 81.1 % of their five-word shingles, and 84.8 % of those of four words."""
    words = [f"word{i}" for i in range(100)]
    changed = ["other" + w if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.no_near_copies(spark, docs, "").collect()} == {1, 3}
