"""Connected components with vertices that have very many neighbours."""

from __future__ import annotations

import pytest

from quiver.operators import components as comp


@pytest.mark.parametrize("hot_rows", [20, comp.DEFAULT_HOT_ROWS])
def test_hubs_and_chains(spark, hot_rows, monkeypatch):
    hot = []
    find = comp.hot_key_rows
    monkeypatch.setattr(comp, "hot_key_rows", lambda *a: hot.append(find(*a)) or hot[-1])
    star = [(500, i) for i in range(501, 700)]
    chain = [(i, i + 1) for i in range(1, 40)]
    edges = spark.createDataFrame([*star, *chain, (700, 700), (None, 3), (699, 800)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in comp.components(edges, hot_rows).distinct().collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 500 for i in [*range(500, 700), 800]}
    assert any(rows for rows, _ in hot) == (hot_rows == 20)
