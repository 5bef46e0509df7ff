"""Physical plan checks: pushdown, pruning, join strategies, no Python in the hot path."""

from __future__ import annotations

import os

from conftest import edges_df

from quiver.operators import degrees, paths, triangles
from quiver.plans import follow_graph


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_and_pushes_filters(spark, data_root):
    df = follow_graph.cap_ids(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(follower_id), IsNotNull(user_id), LessThan(follower_id,20000)" in plan
    assert "ReadSchema: struct<follower_id:bigint,user_id:bigint>" in plan


def test_follower_counts_partial_aggregate(spark, data_root):
    df = follow_graph.follower_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_broadcast_strategy_replicates(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (3, 1)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffle = _plan(paths.weighted_two_hop(df, strategy="shuffle"))
        replicated = _plan(paths.weighted_two_hop(df, strategy="broadcast"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in shuffle and "BroadcastHashJoin" not in shuffle
    assert "BroadcastHashJoin" in replicated


def test_no_cartesian_products(spark):
    df = edges_df(spark, [(1, 2), (2, 3), (3, 1), (1, 1)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for plan in (_plan(triangles.triangle_count(df, "walks")),
                     _plan(triangles.close_paths(df)),
                     _plan(degrees.count_two_hop_paths(df))):
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
            assert "PythonUDF" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pagerank_step_hash_joins_ranks_onto_cached_links(spark):
    from quiver.operators import pagerank as pr

    links = edges_df(spark, [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 3)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = pr.prepare(links)
        plan = _plan(pr.contributions(graph, pr.uniform_ranks(graph)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the per-step part of the plan, above the cached (one-time) link plan
    step_part = plan[:plan.index("InMemoryRelation")]
    assert "ShuffledHashJoin" in step_part and "BuildRight" in step_part
    assert "InMemoryTableScan" in step_part
    assert "SortMergeJoin" not in step_part and "Exchange" not in step_part
