"""Suggestions and look-alikes equal plain counts, whichever accounts are taken for hubs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import edges_df

from quiver.operators.neighbourhoods import similar_accounts, who_to_follow


@pytest.fixture(scope="module")
def follows():
    rng = random.Random(5)
    # made up: account 1 is followed by most others, account 2 follows most others
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(160)] + [(i, 1) for i in range(30)] + [
        (2, i) for i in range(5, 38)] + [(1, 2), (1, 50), (1, 51), (1, 51)]
    return edges


@pytest.mark.parametrize("hubs", [0, 2, 63])
def test_suggestions(spark, follows, hubs):
    real = {(a, b) for a, b in follows if a != b}
    common = Counter((a, c) for a, b in real for b2, c in real if b == b2 and a != c and (a, c) not in real)
    want = []
    for id in {a for a, _ in common}:
        best = sorted((-n, c) for (a, c), n in common.items() if a == id)[:4]
        want += [(id, i, c, -n) for i, (n, c) in enumerate(best, 1)]
    assert sorted(map(tuple, who_to_follow(edges_df(spark, follows), 4, hubs=hubs).collect())) == sorted(want)


@pytest.mark.parametrize("hot_rows, part", [(200_000, 1000), (12, 7)])
def test_look_alikes(spark, follows, hot_rows, part):
    fans = {}
    for a, b in follows:
        if a != b:
            fans.setdefault(b, set()).add(a)
    want = []
    for a in fans:
        near = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        want += [(a, i, b, len(fans[a] & fans[b]), -share) for i, (share, b) in enumerate(near[:4], 1)]
    got = similar_accounts(edges_df(spark, follows), 4, hot_rows=hot_rows, part=part)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_paths_through_hubs_are_not_listed(spark):
    # 3,000 accounts follow one that follows 400 others: 1.2 million paths
    edges = spark.range(3000).selectExpr("id + 1000 as src", "1 as dst").union(spark.range(400).selectExpr("1 as src", "id + 2 as dst"))
    found = who_to_follow(edges)
    assert found.groupBy("position").count().where("count = 3000").count() == 10
    made = found._jdf.queryExecution().executedPlan()
    found.collect()
    rows, todo = [], [made]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Generate" or "Join" in node.nodeName():
            rows.append(node.metrics().apply("numOutputRows").value())
        plans = [node.plan()] if "QueryStage" in node.nodeName() else []
        todo += plans + [node.children().apply(i) for i in range(node.children().size())]
    assert rows and max(rows) < 100_000
