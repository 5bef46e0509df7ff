"""Strong groups, ranks seen from one account, and triangle counts of a stream, on graphs made for the test."""

from __future__ import annotations

import random

import pytest
from conftest import edges_df

from quiver.operators import trusses
from quiver.operators.structure import link_structure
from quiver.operators.triangles import close_wedges, triangle_parts
from quiver.operators.trusses import truss_numbers
from quiver.plans.streams import FOLLOW_SCHEMA, read_stream
from quiver.streaming import triangles as stream_triangles
from quiver.streaming.store import BatchLogTable
from quiver.streaming.triangles import triangle_counts_stream


def _reached(edges, start):
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for a, b in edges:
            if a == at and b not in found:
                found.add(b)
                todo.append(b)
    return found


def test_link_structure_of_a_small_web(spark):
    # a ring, another of the same size, a chain through both, page 0 as a false bridge back, a page by itself
    edges = [(5, 6), (6, 7), (7, 5), (1, 5), (7, 12), (12, 10), (10, 11), (11, 12), (11, 20), (20, 21), (21, 0), (0, 1),
             (30, 0), (5, 6), (6, 6), (40, 41), (41, 40)]
    got = {r.id: (r.group_id, r.members, r.part) for r in link_structure(edges_df(spark, edges), outside=0).collect()}
    real = [(a, b) for a, b in edges if a and b]
    pages = {x for edge in edges for x in edge} - {0}
    reach = {page: _reached(real, page) for page in pages}
    group = {page: min(other for other in reach[page] if page in reach[other]) for page in pages}
    core = 5
    part = {page: "core" if group[page] == core else "in" if core in reach[page] else
            "out" if page in reach[core] else "other" for page in pages}
    assert got == {page: (group[page], list(group.values()).count(group[page]), part[page]) for page in pages}
    assert {p for _, _, p in got.values()} == {"core", "in", "out", "other"}


def test_link_structure_without_links(spark):
    assert link_structure(edges_df(spark, []), outside=0).collect() == []


def _triangles(edges):
    edges = {(a, b) for a, b in edges if None not in (a, b) and a != b}
    corners = [{a, b, c} for a, b in edges for b2, c in edges if b == b2 and (c, a) in edges]
    ids = {v for corner in corners for v in corner}
    return {v: sum(v in corner for corner in corners) // 3 for v in ids}


def test_triangles_are_current_after_every_batch(spark, scratch):
    rng = random.Random(8)
    batches = [[(rng.randrange(9), rng.randrange(9)) for _ in range(14)] for _ in range(3)]
    batches[1] += [(20, 21), (21, 22), (22, 20), (20, 20), (None, 3)] + batches[0][:4]
    arrived = []
    for batch in batches:
        # a new stream each time, as after a restart
        spark.createDataFrame([(a, b, None) for a, b in batch], FOLLOW_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in")
        triangle_counts_stream(read_stream(spark, f"{scratch}/in", FOLLOW_SCHEMA, 1), f"{scratch}/t", f"{scratch}/c",
                               compact_every=1).awaitTermination()
        arrived += batch
        got = dict(map(tuple, BatchLogTable(spark, f"{scratch}/t", ["id"]).read("id BIGINT, triangles BIGINT").collect()))
        assert got == _triangles(arrived)
    assert got[20] == 1


def test_batch_stopped_between_counts_and_edges_counts_once(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, 2, None), (2, 3, None), (3, 1, None)], FOLLOW_SCHEMA).write.parquet(f"{scratch}/in")
    write, fail = BatchLogTable.write_batch, [True]

    def stop_before_edges(table, rows, batch_id):
        if table.path.endswith(".edges") and fail.pop():
            raise RuntimeError("stopped")
        return write(table, rows, batch_id)

    monkeypatch.setattr(BatchLogTable, "write_batch", stop_before_edges)
    run = lambda: triangle_counts_stream(
        read_stream(spark, f"{scratch}/in", FOLLOW_SCHEMA), f"{scratch}/t", f"{scratch}/c").awaitTermination()
    with pytest.raises(Exception, match="stopped"):
        run()
    fail.append(False)
    run()
    assert sorted(map(tuple, BatchLogTable(spark, f"{scratch}/t", ["id"]).read().collect())) == [(1, 1), (2, 1), (3, 1)]


def test_first_batch_is_not_joined_with_stored_edges(spark, scratch, monkeypatch):
    joined = []
    monkeypatch.setattr(stream_triangles, "new_triangles", lambda new, stored, count=stream_triangles.new_triangles: (
        joined.append(stored.count()), count(new, stored))[1])
    for batch in ([(1, 2), (2, 3), (3, 1), (3, 1), (1, 3)], [(3, 2), (1, 2)]):
        spark.createDataFrame([(a, b, None) for a, b in batch], FOLLOW_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{scratch}/in")
        triangle_counts_stream(read_stream(spark, f"{scratch}/in", FOLLOW_SCHEMA), f"{scratch}/t", f"{scratch}/c").awaitTermination()
    assert joined == [4]
    assert sorted(map(tuple, BatchLogTable(spark, f"{scratch}/t", ["id"]).read().collect())) == [(1, 1), (2, 1), (3, 1)]


def test_only_wedges_that_a_cycle_can_use_are_closed(spark):
    # 1 follows 2 and 3, which follow each other: a triangle, but no cycle
    oriented = triangle_parts(edges_df(spark, [(1, 2), (1, 3), (2, 3), (3, 2), (3, 4), (4, 2), (2, 5), (3, 5)])).oriented
    everything = {frozenset((r.a, r.x, r.y)) for r in close_wedges(oriented, oriented).collect()}
    assert everything == {frozenset((1, 2, 3)), frozenset((2, 3, 4)), frozenset((2, 3, 5))}
    assert [{r.a, r.x, r.y} for r in close_wedges(oriented, oriented, in_line=True).collect()] == [{2, 3, 4}]


def test_truss_numbers_equal_peeling(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(14), rng.randrange(14)) for _ in range(70)] + [(20, 21), (21, 20)]
    left = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    want, k = dict.fromkeys(left, 2), 3
    while left:
        near = {v: {x for link in left if v in link for x in link} - {v} for link in left for v in link}
        weak = {(a, b) for a, b in left if len(near[a] & near[b]) < k - 2}
        if weak:
            left = left - weak
        else:
            want.update(dict.fromkeys(left, k))
            k += 1
    assert {(r.a, r.b): r.truss for r in truss_numbers(edges_df(spark, edges)).collect()} == want
    assert max(want.values()) > 4


def test_truss_steps_leave_out_links_that_are_at_rest(spark, monkeypatch):
    # six accounts that are all linked, a strip that unravels link by link, and 300 triangles by themselves
    knit = [(a, b) for a in range(6) for b in range(a)]
    strip = [(a, a + n) for a in range(10, 22) for n in (1, 2)] + [(22, 23)]
    single = [(a + i, a + (i + 1) % 3) for a in range(100, 1000, 3) for i in range(3)]
    rows, write = [], trusses.written

    def counted(df, label):
        out = write(df, label)
        rows.append(out.count())
        return out

    monkeypatch.setattr(trusses, "written", counted)
    got = {(r.a, r.b): r.truss for r in truss_numbers(edges_df(spark, knit + strip + single)).collect()}
    assert got == {(min(e), max(e)): 6 if e in knit else 3 for e in knit + strip + single}
    # the triangles and the first estimates; no later step comes near the 900 links of single triangles
    assert rows[0] > 300 and rows[1] > 900 and len(rows) > 5 and max(rows[2:]) < 60
