"""Audiences, bursts of followers and frequent tokens against counts by hand."""

from __future__ import annotations

import datetime as dt
import random
from quiver.operators.sketches import frequent_tokens
from quiver.plans.streams import FOLLOW_SCHEMA, read_stream
from quiver.streaming import jobs as streams
from quiver.streaming.store import BatchLogTable


def test_bursts_join_across_hours_and_late_rows(spark, scratch):
    def at(hour, minute, second=0):
        return dt.datetime(2026, 3, 1, hour, minute, second)
    batches = [[(1, 7, at(10, 0)), (2, 7, at(11, 50)), (3, 7, at(13, 0)), (4, 8, at(9, 0)), (5, 8, None)],
               # the late row joins two runs; the last comes a second too late for the next account's
               [(6, 7, at(10, 50)), (4, 8, at(10, 0)), (4, 8, at(11, 0, 1)), (None, 8, at(10, 30))]]
    for rows in batches:
        spark.createDataFrame(rows, FOLLOW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        streams.follow_runs_stream(read_stream(spark, f"{scratch}/in", FOLLOW_SCHEMA, 1), f"{scratch}/t",
                                   f"{scratch}/c").awaitTermination()
    hours = BatchLogTable(spark, f"{scratch}/t", ["id", "hour"], mode="append").read()
    assert streams.bursts(hours).collect() == [(7, at(10, 0), at(11, 50), 3)]
    assert sorted(map(tuple, streams.bursts(hours, least=2).collect())) == [
        (7, at(10, 0), at(11, 50), 3), (8, at(9, 0), at(10, 0), 2)]


def test_frequent_tokens_among_many_rare_ones(spark):
    rows = spark.range(300_000).selectExpr(
        "case when id % 100 = 0 then 'often' when id % 2000 = 1 then 'seldom' when id % 500 = 2 then '' "
        "when id % 7 = 3 then null else concat('t', id) end as token").repartition(7)
    counts = {r.token: r["count"] for r in rows.where("token is not null").groupBy("token").count().where("count > 1").collect()}
    total = rows.where("token is not null").count()
    got = {r.token: r.n for r in frequent_tokens(rows).collect()}
    assert set(got) == {"often", ""}
    assert all(abs(got[token] - counts[token]) <= 0.0001 * total for token in got)
    assert frequent_tokens(rows.limit(0)).collect() == []
