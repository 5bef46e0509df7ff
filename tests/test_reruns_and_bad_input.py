"""Reruns on changed input, bad lines, nulls in written files and time zones."""

from __future__ import annotations

import pytest
from conftest import edges_df
from pyspark.sql import functions as F

from quiver.operators.pagerank import pagerank
from quiver.sources import sinks, text
from quiver.streaming.jobs import utc_hour


def test_pagerank_reads_a_replaced_table(spark, scratch):
    for pairs in ([(1, 2), (2, 3), (3, 1)], [(7, 8), (8, 9), (9, 7), (9, 1)]):
        edges_df(spark, pairs).write.mode("overwrite").parquet(f"{scratch}/links")
        ranks = {r["id"]: r["rank"] for r in pagerank(spark.read.parquet(f"{scratch}/links")).collect()}
        assert set(ranks) == {v for pair in pairs for v in pair} and abs(sum(ranks.values()) - 1) < 1e-9


@pytest.mark.parametrize("line", ["5,", ",0.25", "x,abc", "1,0.5,3", "7"])
def test_a_bad_rank_line_fails_every_use(spark, scratch, line):
    spark.createDataFrame([("1,0.5",), ("",), (line,)], "value string").write.text(f"{scratch}/ranks")
    for use in (lambda d: d.count(), lambda d: d.select("id").collect()):
        with pytest.raises(Exception, match="invalid rank line"):
            use(text.read_ranks(spark, f"{scratch}/ranks"))


def test_a_null_keeps_its_field(spark, scratch):
    rows = spark.createDataFrame([(1, None, 3)], "a int, b string, c int")
    sinks.write_delimited(rows, f"{scratch}/lines")
    sinks.write_tuples(rows, f"{scratch}/tuples")
    assert [spark.read.text(f"{scratch}/{x}").first()[0] for x in ("lines", "tuples")] == ["1,,3", "(1,,3)"]


def test_hours_are_utc_in_a_half_hour_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        times = spark.range(1).select(F.timestamp_seconds(F.lit(7200 + 1900)).alias("t"))
        assert times.select(F.unix_seconds(utc_hour("t"))).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
