"""Streaming jobs: final results equal the batch results, and restarts count nothing twice."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from quiver.plans.streams import FOLLOW_SCHEMA, LINE_SCHEMA, POST_SCHEMA, read_stream, with_arrival
from quiver.streaming import jobs as streams
from quiver.streaming.store import BatchLogTable


def _follows(spark, folder, batches):
    """Write each batch of follow rows as its own Parquet file, arriving one second apart."""
    for rows in batches:
        before = set(glob.glob(f"{folder}/*.parquet"))
        spark.createDataFrame(rows, FOLLOW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stamp = time.time() + len(before)
        for path in set(glob.glob(f"{folder}/*.parquet")) - before:
            os.utime(path, (stamp, stamp))
        time.sleep(0.01)


def _t(day, hour):
    return dt.datetime(2026, 3, day, hour, 30)


BATCH_A = [(1, 11, _t(1, 0)), (2, 11, _t(1, 0)), (3, 5, _t(1, 1)), (None, 5, _t(1, 1))]
BATCH_B = [(1, 11, _t(1, 0)), (4, 11, _t(2, 3)), (11, 11, None), (5, 3, _t(1, 0))]
BATCH_C = [(6, 11, _t(1, 0)), (7, 5, _t(3, 8)), (1, None, _t(3, 8))]


def _counts(rows):
    out = {}
    for s, d, _ in rows:
        if s is not None and d is not None:
            out[d] = out.get(d, 0) + 1
    return out


def test_follower_counts_restart_exactly_once(spark, scratch):
    src = f"{scratch}/in"
    _follows(spark, src, [BATCH_A, BATCH_B])
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    q = streams.follower_counts_stream(read_stream(spark, src, FOLLOW_SCHEMA, files_per_batch=1), table, ckpt)
    q.awaitTermination()
    first = dict(tuple(r) for r in BatchLogTable(spark, table, ["id"]).read().collect())
    assert first == _counts(BATCH_A + BATCH_B)
    # restart from the checkpoint after more data arrived; already counted files are not re-read
    _follows(spark, src, [BATCH_C])
    q = streams.follower_counts_stream(read_stream(spark, src, FOLLOW_SCHEMA, files_per_batch=1), table, ckpt)
    q.awaitTermination()
    final = dict(tuple(r) for r in BatchLogTable(spark, table, ["id"]).read().collect())
    assert final == _counts(BATCH_A + BATCH_B + BATCH_C)


def test_replayed_batch_is_applied_once(spark, scratch):
    table = BatchLogTable(spark, f"{scratch}/t", ["id"], mode="add")
    batch = spark.createDataFrame([(1, 2), (3, 1)], "id BIGINT, followers BIGINT")
    assert table.write_batch(batch, 0)
    assert not table.write_batch(batch, 0)
    table.write_batch(batch, 1)
    table.compact()
    assert not table.write_batch(batch, 1)
    table.write_batch(batch, 2)
    assert dict(tuple(r) for r in table.read().collect()) == {1: 6, 3: 3}


def test_hourly_and_degree_streams(spark, scratch):
    src = f"{scratch}/in"
    _follows(spark, src, [BATCH_A, BATCH_B, BATCH_C])
    q = streams.hourly_follows_stream(read_stream(spark, src, FOLLOW_SCHEMA, files_per_batch=1), f"{scratch}/h", f"{scratch}/hc")
    q.awaitTermination()
    got = {(r.id, r.window_start): r.follows
           for r in BatchLogTable(spark, f"{scratch}/h", ["id", "window_start"]).read().collect()}
    assert got[(11, dt.datetime(2026, 3, 1, 0))] == 4
    assert got[(11, dt.datetime(2026, 3, 2, 3))] == 1
    assert sum(got.values()) == 8

    q = streams.degree_merge_stream(read_stream(spark, src, FOLLOW_SCHEMA, files_per_batch=1), f"{scratch}/d", f"{scratch}/dc")
    q.awaitTermination()
    degrees = {r.id: (r.in_degree, r.out_degree)
               for r in BatchLogTable(spark, f"{scratch}/d", ["id"]).read().collect()}
    assert degrees[11] == (6, 1) and degrees[1] == (0, 2) and degrees[5] == (2, 1)


def _kept(spark, src, out, files_per_batch, delay):
    stream = with_arrival(read_stream(spark, src, FOLLOW_SCHEMA, files_per_batch=files_per_batch))
    streams.watermarked_hourly_follows_stream(stream, f"{out}/w", f"{out}/wc", delay=delay,
                                              compact_every=2).awaitTermination()
    return {(r.id, r.window_start): r.follows
            for r in BatchLogTable(spark, f"{out}/w", ["id", "window_start"]).read().collect()}


def test_watermark_drops_the_same_rows_for_any_batch_size(spark, scratch):
    late = [(8, 11, _t(1, 0)), (8, 11, _t(19, 1))]
    batches = [BATCH_A, [(9, 11, _t(20, 0)), (9, 5, _t(1, 0))], late, BATCH_B, [(9, 11, _t(18, 0))]]
    _follows(spark, f"{scratch}/in", batches)
    want, latest = {}, None
    for src, dst, time_ in (row for rows in batches for row in rows):
        if src is None or dst is None or time_ is None:
            continue
        if latest is None or time_ >= latest - dt.timedelta(days=1):
            key = (dst, time_.replace(minute=0))
            want[key] = want.get(key, 0) + 1
        latest = max(latest or time_, time_)
    assert sum(want.values()) == 5
    for size in (1, 2, 64):
        assert _kept(spark, f"{scratch}/in", f"{scratch}/{size}", size, "1 day") == want


def test_latest_time_before_a_row_crosses_runs(spark):
    times = [3, 1, 5, 2, 2, 9, 4, 10]
    rows = spark.createDataFrame([(0, "f", i, _t(t, 0)) for i, t in enumerate(times)],
                                 "file_time INT, file_path STRING, row_index BIGINT, t TIMESTAMP")
    got = {r.row_index: r.latest for r in streams.with_latest_before(rows, "t", rows_per_run=3).collect()}
    assert got == {i: _t(max(times[:i]), 0) if i else None for i in range(len(times))}


def test_reads_after_compaction_leave_older_batches_alone(spark, scratch):
    table = BatchLogTable(spark, f"{scratch}/t", ["id"], mode="add")
    batch = spark.createDataFrame([(1, 2)], "id BIGINT, followers BIGINT")
    for i in range(3):
        table.write_batch(batch, i)
    table.compact()
    table.write_batch(batch, 3)
    read = table.read()
    assert {os.path.relpath(f, f"file://{scratch}/t").split("/")[0] for f in read.inputFiles()} == {"since=000000000003"}
    assert read.collect() == [(1, 8)]


def test_token_and_line_validation_streams(spark, scratch):
    # made-up post bodies
    posts = [(1, 1, None, None, "a b\nc"), (2, 1, None, None, "x c\n")]
    spark.createDataFrame(posts, POST_SCHEMA).write.parquet(f"{scratch}/posts")
    q = streams.last_token_counts_stream(read_stream(spark, f"{scratch}/posts", POST_SCHEMA),
                                         f"{scratch}/tok", f"{scratch}/tokc")
    q.awaitTermination()
    got = dict(tuple(r) for r in BatchLogTable(spark, f"{scratch}/tok", ["token"]).read().collect())
    assert got == {"b": 1, "c": 2, "": 1}

    lines = [("f", 1, "1,2"), ("f", 2, "x,3"), ("f", 3, ""), ("f", 4, "1,2,3")]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{scratch}/lines")
    q = streams.edge_line_validation_stream(read_stream(spark, f"{scratch}/lines", LINE_SCHEMA),
                                            f"{scratch}/e", f"{scratch}/qr", f"{scratch}/ec")
    q.awaitTermination()
    edges = BatchLogTable(spark, f"{scratch}/e", ["path", "line_no"], mode="append").read().collect()
    bad = BatchLogTable(spark, f"{scratch}/qr", ["path", "line_no"], mode="append").read().collect()
    assert [(r.line_no, r.src, r.dst) for r in edges] == [(1, 1, 2)]
    assert sorted((r.line_no, r.reason) for r in bad) == [(2, "not_a_number"), (3, "empty"), (4, "field_count")]


def test_crashed_batch_folder_is_ignored_and_rewritten(spark, scratch):
    table = BatchLogTable(spark, f"{scratch}/t", ["id"], mode="add")
    batch = spark.createDataFrame([(1, 2)], "id BIGINT, followers BIGINT")
    # a folder left by a write that died before its commit marker
    stale = f"{scratch}/t/batch=000000000000"
    batch.write.parquet(stale)
    os.remove(f"{stale}/_SUCCESS")
    assert table.read("id BIGINT, followers BIGINT").count() == 0
    assert table.write_batch(batch, 0)
    assert not table.write_batch(batch, 0)
    assert os.path.exists(stale)
    assert dict(tuple(r) for r in table.read().collect()) == {1: 2}
