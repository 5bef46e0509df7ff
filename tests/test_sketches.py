"""Approximate aggregates against exact values over the test tables."""

from __future__ import annotations

import os

from quiver.operators import degrees, sketches, triangles
from quiver.sources.tables import follow_edges


def test_approx_distinct_followers_error(spark, data_root):
    edges = follow_edges(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.id: r.followers for r in degrees.distinct_follower_counts(edges).collect()}
    approx = {r.id: r.followers for r in sketches.approx_distinct_followers(edges).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert abs(approx[11] - exact[11]) <= 0.05 * exact[11]


def test_approx_quantiles_rank_error(spark, data_root):
    edges = follow_edges(spark, os.path.join(data_root, "sf0.01"))
    counts = sorted(r.followers for r in degrees.follower_counts(edges).collect())
    n = len(counts)
    for row in sketches.approx_follower_quantiles(edges).collect():
        v = row.followers
        assert v in counts
        below = sum(c < v for c in counts) / n
        at_most = sum(c <= v for c in counts) / n
        assert below <= row.q + 0.001 and at_most >= row.q - 0.001


def test_approx_triangles_close_to_exact(spark, data_root):
    edges = follow_edges(spark, os.path.join(data_root, "sf0.01"))
    exact = triangles.triangle_count(edges, "clean").first().triangles
    sampled = triangles.approx_triangle_count(edges, sample_wedges=20_000).first().triangles
    assert abs(sampled - exact) <= 0.1 * exact

