"""Hand-checkable graphs, one per semantic corner, against brute-force counts."""

from __future__ import annotations

import itertools

import pytest
from conftest import edges_df

from quiver.operators import degrees, edges as edge_ops, paths, triangles

GRAPHS = {
    "cycle": [(1, 2), (2, 3), (3, 1)],
    "transitive": [(1, 2), (2, 3), (1, 3)],
    "mutual": [(1, 2), (2, 1)],
    "complete": [(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (3, 2)],
    "duplicate": [(1, 2), (1, 2), (2, 3), (3, 1)],
    "self_loop": [(1, 1), (1, 2), (2, 1)],
    "social": [(1, 2), (2, 3), (3, 1), (2, 1), (3, 4), (4, 2), (4, 5), (6, 1), (1, 20000), (20000, 3)],
    "loops_everywhere": [(1, 1), (1, 1), (2, 2), (1, 2), (2, 1), (2, 1), (2, 3), (3, 1), (3, 3)],
    "empty": [],
}


def brute(edges):
    """Every count straight from its definition over the bag of edge rows."""
    triples = [(e1, e2, e3) for e1, e2, e3 in itertools.product(edges, repeat=3)
               if e1[1] == e2[0] and e2[1] == e3[0] and e3[1] == e1[0]]
    walks = len(triples)
    no_round_trip = sum(1 for e1, e2, _ in triples if e1[0] != e2[1])
    distinct = set(edges)
    support = [len({z for (z, x2) in distinct if x2 == x and (y, z) in distinct}) for (x, y) in edges]
    clean = {(a, b) for a, b in distinct if a != b}
    verts = {v for e in clean for v in e}
    cycles = [(a, b, c) for a in verts for b in verts for c in verts
              if a < b and a < c and b != c and (a, b) in clean and (b, c) in clean and (c, a) in clean]
    path_rows = [(a, b, c) for (a, b) in edges for (b2, c) in edges if b == b2]
    return {"walks": walks // 3, "no_round_trip": no_round_trip // 3, "set_lookup": sum(support) // 3,
            "clean": len(cycles), "W": walks, "support": support, "cycles": cycles, "paths": path_rows,
            "triples": triples}


@pytest.mark.parametrize("name", sorted(GRAPHS))
@pytest.mark.parametrize("semantics", ["walks", "no_round_trip", "set_lookup", "clean"])
def test_triangle_semantics(spark, name, semantics):
    e = GRAPHS[name]
    got = triangles.triangle_count(edges_df(spark, e), semantics=semantics).collect()
    assert [r.triangles for r in got] == [brute(e)[semantics]]


@pytest.mark.parametrize("name", ["duplicate", "loops_everywhere"])
def test_strategies_and_hot_keys_agree(spark, name):
    e = GRAPHS[name]
    df = edges_df(spark, e)
    want = brute(e)
    for semantics in ("walks", "no_round_trip", "set_lookup", "clean"):
        for strategy in ("shuffle", "broadcast"):
            got = triangles.triangle_count(df, semantics=semantics, strategy=strategy, hot_rows=1).first()
            assert got.triangles == want[semantics], (semantics, strategy)


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_close_paths_rows(spark, name):
    e = GRAPHS[name]
    got = sorted(tuple(r) for r in triangles.close_paths(edges_df(spark, e)).collect())
    want = sorted((t[0][0], t[0][1], t[1][1]) for t in brute(e)["triples"])
    assert got == want


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_edge_support_rows(spark, name):
    e = GRAPHS[name]
    got = sorted(tuple(r) for r in triangles.edge_triangle_support(edges_df(spark, e), hot_rows=1).collect())
    want = sorted((x, y, s) for (x, y), s in zip(e, brute(e)["support"]))
    assert got == want


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_triangles_per_account(spark, name):
    e = GRAPHS[name]
    got = dict(tuple(r) for r in triangles.triangles_per_account(edges_df(spark, e)).collect())
    want = {}
    for cyc in brute(e)["cycles"]:
        for v in cyc:
            want[v] = want.get(v, 0) + 1
    assert got == want


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_two_hop_paths_and_counts(spark, name):
    e = GRAPHS[name]
    df = edges_df(spark, e)
    want = sorted(brute(e)["paths"])
    for hot in (1, 10_000):
        got = sorted(tuple(r) for r in paths.two_hop_paths(df, hot_rows=hot).collect())
        assert got == want
    assert degrees.count_two_hop_paths(df).first().paths == len(want)
    no_rt = sorted(p for p in want if p[0] != p[2])
    assert sorted(tuple(r) for r in paths.two_hop_paths(df, round_trips=False).collect()) == no_rt
    closing = sorted(tuple(r) for r in paths.needed_closing_edges(df).collect())
    assert closing == sorted((c, a) for a, _, c in no_rt)


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_closing_edge_counts_sum(spark, name):
    e = GRAPHS[name]
    rows = triangles.closing_edge_counts(edges_df(spark, e)).collect()
    b = brute(e)
    c = sum(1 for e1, e2, _ in b["triples"] if e1[0] != e2[1])
    assert sum(r.n_edges * r.n_paths for r in rows) == c
    for r in rows:
        assert r.n_edges == e.count((r.src, r.dst))
        assert r.n_paths == sum(1 for (a, m) in e for (m2, z) in e
                                if a == r.dst and m == m2 and z == r.src and r.src != r.dst)


def test_follower_counts_social(spark):
    got = dict(tuple(r) for r in degrees.follower_counts(edges_df(spark, GRAPHS["social"])).collect())
    assert got == {1: 3, 2: 2, 3: 2, 4: 1, 5: 1, 20000: 1}


def test_cap_ids_social(spark):
    df = edge_ops.cap_ids(edges_df(spark, GRAPHS["social"]), 20000)
    assert df.count() == 8
    assert triangles.triangle_count(df).first().triangles == 2


def test_empty_totals_are_zero(spark):
    df = edges_df(spark, [])
    assert degrees.count_two_hop_paths(df).first().paths == 0
    for semantics in ("walks", "no_round_trip", "set_lookup", "clean"):
        assert triangles.triangle_count(df, semantics=semantics).first().triangles == 0


def test_degrees_and_roles(spark):
    e = GRAPHS["loops_everywhere"]
    df = edges_df(spark, e)
    got = {r.id: (r.in_degree, r.out_degree) for r in degrees.degrees(df).collect()}
    for v in {x for pair in e for x in pair}:
        assert got[v] == (sum(1 for _, d in e if d == v), sum(1 for s, _ in e if s == v))
    roles = edge_ops.vertex_roles(df).collect()
    assert len(roles) == 2 * len(e)
    assert sum(1 for r in roles if r.tag == "in" and r.id == 1) == got[1][0]


def test_mutual_pairs_and_distinct_counts(spark):
    e = GRAPHS["loops_everywhere"] + [(5, 6), (6, 5), (6, 5)]
    df = edges_df(spark, e)
    assert sorted(tuple(r) for r in edge_ops.mutual_pairs(df).collect()) == [(1, 2), (5, 6)]
    got = dict(tuple(r) for r in degrees.distinct_follower_counts(df).collect())
    assert got == {v: len({s for s, d in set(e) if d == v}) for v in {d for _, d in e}}


def test_adjacency(spark):
    e = [(3, 1), (2, 1), (2, 1), (1, 1), (1, 2)]
    df = edges_df(spark, e)
    sets_in = {r.id: r.neighbors for r in degrees.adjacency(df, "in", True).collect()}
    assert sets_in == {1: [1, 2, 3], 2: [1]}
    lists_out = {r.id: r.neighbors for r in degrees.adjacency(df, "out", False).collect()}
    assert lists_out == {3: [1], 2: [1, 1], 1: [1, 2]}


def test_top_followed_ties(spark):
    e = [(1, 5), (2, 5), (1, 4), (2, 4), (3, 9)]
    got = [tuple(r) for r in degrees.top_followed_accounts(edges_df(spark, e), k=2).collect()]
    assert got == [(4, 2), (5, 2)]


def test_reciprocity(spark):
    e = [(1, 2), (2, 1), (2, 1), (1, 3), (1, 1), (3, 4), (4, 3), (5, 1)]
    got = {r.id: (r.follows, r.followed_back) for r in edge_ops.reciprocity(edges_df(spark, e)).collect()}
    assert got == {1: (2, 1), 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (1, 0)}


def test_top_two_hop_accounts(spark):
    e = [(1, 2), (2, 3), (4, 2), (2, 5), (3, 1)]
    got = [tuple(r) for r in degrees.top_two_hop_accounts(edges_df(spark, e), k=2).collect()]
    assert got == [(2, 4), (1, 1)]


def test_triangle_count_max_id(spark):
    df = edges_df(spark, GRAPHS["social"])
    assert triangles.triangle_count(df, max_id=20000).first().triangles == 2


def test_two_hop_salting_by_path_volume(spark):
    # few followers, many followees: the path count, not the in-degree, makes the key hot
    e = [(1, 2), (3, 2)] + [(2, 10 + i) for i in range(40)] + [(10, 2)]
    df = edges_df(spark, e)
    plain = sorted(tuple(r) for r in paths.weighted_two_hop(df).collect())
    salted = sorted(tuple(r) for r in paths.weighted_two_hop(df, hot_rows=10**9, hot_output=5).collect())
    assert salted == plain and len(plain) == 3 * 40 + 1
