"""Hot-key helpers give the same rows as plain joins and plain repetition."""

from __future__ import annotations

import pytest

from quiver.operators import skew


def test_expand_multiplicity_across_chunks(spark):
    df = spark.createDataFrame([(1, 1), (2, 4096), (3, 4097), (4, 10_000)], "k BIGINT, w BIGINT")
    got = {r.k: r.n for r in skew.expand_multiplicity(df, "w", chunk=4096).groupBy("k").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {1: 1, 2: 4096, 3: 4097, 4: 10_000}
    small = skew.expand_multiplicity(df.where("k = 3"), "w", chunk=7)
    assert small.count() == 4097 and small.columns == ["k"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_by_key_matches_plain_join(spark, how):
    big = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 20), (3, 30), (9, 90)],
                                "k BIGINT, v BIGINT")
    table = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "id BIGINT, name STRING")
    plain = sorted(tuple(r) for r in skew.attach_by_key(big, table, "k", "id", [], how).collect())
    hot = [tuple(r) for r in table.where("id = 1").collect()]
    split = sorted(tuple(r) for r in skew.attach_by_key(big, table, "k", "id", hot, how).collect())
    assert split == plain
    assert (9, 90, None) in plain if how == "left" else len(plain) == 5


def test_attach_by_two_column_key(spark):
    big = spark.createDataFrame([(1, 2, "a"), (1, 2, "b"), (2, 1, "c"), (5, 5, "d")], "x BIGINT, y BIGINT, t STRING")
    table = spark.createDataFrame([(1, 2, 7), (2, 1, 8)], "cx BIGINT, cy BIGINT, w BIGINT")
    hot = [(1, 2, 7)]
    got = sorted(tuple(r) for r in skew.attach_by_key(big, table, ["x", "y"], ["cx", "cy"], hot).collect())
    assert got == [(1, 2, "a", 7), (1, 2, "b", 7), (2, 1, "c", 8)]


@pytest.mark.parametrize("plan", [[(1, 5, 1)], [(1, 1, 3)], [(1, 4, 3), (2, 1, 1)]])
def test_grid_join_matches_plain_join(spark, plan):
    left = spark.createDataFrame([(i, 1) for i in range(50)] + [(100, 2), (101, 3)], "a BIGINT, b BIGINT")
    right = spark.createDataFrame([(1, j) for j in range(7)] + [(2, 9)], "b2 BIGINT, c BIGINT")
    plain = sorted(tuple(r) for r in left.join(right, left.b == right.b2).collect())
    cut = sorted(tuple(r) for r in skew.grid_join(left, right, "b", "b2", plan, ["a"], ["c"]).collect())
    assert cut == plain and len(plain) == 50 * 7 + 1


def test_heavy_keys_are_cut_on_the_side_that_is_long(spark):
    rows = [(i, 1) for i in range(60)] + [(0, 2)] + [(i, 3) for i in range(40)]
    left = spark.createDataFrame(rows, "a BIGINT, b BIGINT")
    right = spark.createDataFrame([(1, 0)] + [(2, j) for j in range(60)] + [(3, j) for j in range(40)],
                                  "b2 BIGINT, c BIGINT")
    plan = {key: cut for key, *cut in skew.grid_plan(left, right, "b", "b2", hot_rows=30, hot_output=400)}
    assert plan[1][0] > 1 and plan[1][1] == 1
    assert plan[2][0] == 1 and plan[2][1] > 1
    assert min(plan[3]) > 1
    assert skew.grid_plan(left, right, "b", "b2") == []
    assert skew.grid_plan(left.limit(0), right, "b", "b2", 1, 1) == []


def test_every_key_above_an_average_partition_is_hot(spark):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stats = spark.createDataFrame([(i, i) for i in range(1, 101)], "id BIGINT, n BIGINT")
    hot, piece = skew.hot_key_rows(stats, "n", min_rows=90)
    assert piece == max(90, -(-5050 // partitions)) and len(hot) <= partitions
    assert {r.id for r in hot} == {i for i in range(1, 101) if i >= piece}
    assert skew.hot_key_rows(stats.where("id < 0"), "n", 5)[0] == []
