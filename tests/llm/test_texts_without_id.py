"""Repeated passages in rows without an id, on texts made up for the test."""

from __future__ import annotations

from quiver.llm import passages


def test_rows_without_id_are_documents_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 2000)
    shared = " ".join(f"shared{k}" for k in range(30))
    own = [" ".join(f"own{i}x{k}" for k in range(40 + i)) for i in range(12)]
    rows = [(None, f"{text} {shared} end{i}") for i, text in enumerate(own)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert sorted(r["n_removed"] for r in found) == [0] + [30] * 11
    assert {r["kept_text"].replace(shared + " ", "") for r in found} == {f"{text} end{i}" for i, text in enumerate(own)}
