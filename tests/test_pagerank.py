"""PageRank against hand-computed values, the known k = 1000 chain ranks and invariants."""

from __future__ import annotations

import math

import pytest
from conftest import edges_df

from quiver.operators import pagerank as pr

WEB = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 3)]


def _ranks(df):
    return {r.id: r.rank for r in df.collect()}


@pytest.mark.parametrize("iterations,want", [
    (1, [0.149, 0.149, 0.489, 0.149, 0.064]),
    (10, [0.214310922986, 0.156922883038, 0.348191590121, 0.214310922986, 0.0662636808679]),
])
def test_web_graph(spark, iterations, want):
    got = _ranks(pr.pagerank(edges_df(spark, WEB), alpha=0.15, iterations=iterations))
    assert [got[i] for i in range(1, 6)] == pytest.approx(want, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-12)


@pytest.mark.parametrize("alpha,iterations,want", [
    (0.0, 1, [1 / 27, 4 / 27, 4 / 27]),
    (0.15, 1, [0.0481481481481, 0.142592592593, 0.142592592593]),
    (0.15, 10, [0.0614325667349, 0.113733063434, 0.158167703164]),
])
def test_small_chain(spark, alpha, iterations, want):
    got = _ranks(pr.pagerank(pr.chain_graph(spark, 3), alpha=alpha, iterations=iterations, sink_id=0))
    assert 0 not in got
    assert [got[i] for i in range(1, 4)] == pytest.approx(want, rel=1e-9)


def test_chain_100_positions(spark):
    got = _ranks(pr.pagerank(pr.chain_graph(spark, 100), alpha=0.15, iterations=10, sink_id=0))
    assert len(got) == 10_000
    want = {1: 1.58881257356e-5, 2: 2.93912205233e-5, 10: 8.50132588626e-5, 11: 1.04700699297e-4}
    for pos, value in want.items():
        for chain in (0, 57, 99):
            assert got[chain * 100 + pos] == pytest.approx(value, rel=1e-9)
    top = pr.top_ranked(pr.pagerank(pr.chain_graph(spark, 100), alpha=0.15, iterations=10, sink_id=0), k=100)
    ids = [r.id for r in top.collect()]
    assert ids[:3] == [11, 12, 13] and len(ids) == 100


def test_known_chain_ranks(spark):
    """The k = 1000, jump-free, ten-step chain run with known ranks; rank depends on chain position only."""
    ranks = pr.pagerank(pr.chain_graph(spark, 1000), alpha=0.0, iterations=10, sink_id=0)
    want = {1: 1.0090360841261088e-9, 2: 2.017064140196183e-9, 5: 5.035110205251211e-9,
            9: 9.045120210252258e-9, 10: 1.0045120210252272e-8, 70: 1.0100451202102523e-6}
    ids = [pos + chain * 1000 for pos in want for chain in (0, 284, 999)]
    got = _ranks(ranks.where(ranks.id.isin(ids)))
    for pos, value in want.items():
        for chain in (0, 284, 999):
            assert got[pos + chain * 1000] == pytest.approx(value, rel=1e-9)


def test_hot_source_salting_matches(spark):
    # one source with many links exercises the salted contribution join
    links = [(1, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 30)] + [(5, 0), (6, 0)]
    df = edges_df(spark, links)
    plain = _ranks(pr.pagerank(df, alpha=0.15, iterations=5, sink_id=0))
    graph = pr.prepare(df, sink_id=0, hot_rows=4)
    assert graph.salts
    salted = _ranks(pr.run(graph, pr.uniform_ranks(graph), alpha=0.15, iterations=5))
    assert salted.keys() == plain.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], rel=1e-12)


def test_one_step_pieces(spark):
    links = edges_df(spark, [(1, 2), (1, 2), (1, 0), (2, 3), (3, 3), (0, 1)])
    stored = spark.createDataFrame([(1, 0.5), (2, 0.25), (4, 0.25)], "id BIGINT, rank DOUBLE")
    contrib = sorted(tuple(r) for r in pr.rank_contributions(links, stored, sink_id=0).collect())
    assert contrib == sorted([(2, 0.5 / 3), (2, 0.5 / 3), (0, 0.5 / 3), (3, 0.25), (3, 0.0)])
    graph = pr.prepare(links, extra_vertices=stored.select("id"), sink_id=0)
    ranks = pr.ranks_from(graph, stored)
    mass = _ranks(pr.incoming_mass(graph, ranks).withColumnRenamed("mass", "rank"))
    assert mass == pytest.approx({1: 0.0, 2: 1 / 3, 3: 0.25, 4: 0.0})
    d = pr.dangling_mass(graph, ranks).first().mass
    assert d == pytest.approx(0.5 / 3 + 0.25)
    new = _ranks(pr.step(graph, ranks, 0.15))
    assert sum(new.values()) == pytest.approx(0.15 + 0.85 * 1.0)
    assert new[4] == pytest.approx(0.15 / 4 + 0.85 * d / 4)


def test_first_ranks_numeric_order(spark):
    ranks = spark.createDataFrame([(i, 1.0 / (i + 1)) for i in (10, 9, 100, 2, 0)], "id BIGINT, rank DOUBLE")
    assert [r.id for r in pr.first_ranks(ranks, 3, sink_id=0).collect()] == [2, 9, 10]


def test_top_ranked_ties_to_smaller_id(spark):
    ranks = spark.createDataFrame([(5, 0.1), (3, 0.1 + 1e-18), (4, 0.2)], "id BIGINT, rank DOUBLE")
    assert [r.id for r in pr.top_ranked(ranks, 3).collect()] == [4, 3, 5]


def test_ranks_sum_to_one_each_step(spark):
    totals = []
    pr.pagerank(edges_df(spark, WEB + [(6, 0), (0, 2)]), alpha=0.15, iterations=4, sink_id=0,
                on_step=lambda i, r: totals.append(r.agg({"rank": "sum"}).first()[0]))
    assert all(math.isclose(t, 1.0, rel_tol=1e-12) for t in totals) and len(totals) == 4


def test_snapshot_dir_writes_every_step(spark, scratch):
    from quiver.sources.snapshots import last_complete_step, read_snapshot

    ranks = _ranks(pr.pagerank(edges_df(spark, WEB), iterations=3, snapshot_dir=f"{scratch}/snaps"))
    assert last_complete_step(spark, f"{scratch}/snaps", 3) == 3
    stored = _ranks(read_snapshot(spark, f"{scratch}/snaps", 3))
    assert stored == ranks
