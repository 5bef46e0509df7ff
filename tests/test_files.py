"""Sinks, readers, snapshot runs and their restart."""

from __future__ import annotations

import glob
import os

import pytest
from conftest import edges_df

from quiver.operators import pagerank as pr
from quiver.plans import jobs
from quiver.sources import snapshots
from quiver.sources import sinks
from quiver.sources.text import read_edges, read_lines, read_ranks


def test_delimited_sorted_text_order(spark, scratch):
    df = spark.createDataFrame([("1000004", 1), ("10000039", 2), ("2", 3)], "id STRING, n BIGINT")
    out = f"{scratch}/tsv"
    sinks.write_delimited(df, out, sep="\t", single_file=True, sort_by="id")
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    assert open(files[0]).read().split("\n")[:3] == ["10000039\t2", "1000004\t1", "2\t3"]


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # made-up ids with quotes, separators, CR/LF, spaces and empty text
    values = ["", " a ", 'x"y', "a\r", "a\tb", "é", "a,b", '"', "null", "a\nb", " "]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "id STRING, followers BIGINT")
    out = f"{scratch}/csv"
    sinks.write_csv(df, out, single_file=True)
    assert len(glob.glob(f"{out}/part-*")) == 1
    back = sinks.read_csv_back(spark, out, "id STRING, followers BIGINT").collect()
    assert sorted((r.followers, r.id) for r in back) == list(enumerate(values))


def test_tuples_and_ranks_round_trip(spark, scratch):
    ranks = spark.createDataFrame([(1, 1.0100451202102523e-6), (2, 0.1), (3, 1 / 3)], "id BIGINT, rank DOUBLE")
    sinks.write_delimited(ranks, f"{scratch}/ranks")
    assert sorted(tuple(r) for r in read_ranks(spark, f"{scratch}/ranks").collect()) == \
        sorted(tuple(r) for r in ranks.collect())
    sinks.write_tuples(ranks.limit(1), f"{scratch}/tuples")
    assert read_lines(spark, f"{scratch}/tuples").first().value == "(1,1.0100451202102523E-6)"


def test_read_ranks_fails_on_bad_line(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("1,0.5\nx,0.5\n")
    with pytest.raises(Exception):
        read_ranks(spark, path).collect()


def test_read_edges_drops_rows_without_ids(spark, scratch):
    path = f"{scratch}/edges"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("1,2\n3,4,5\n7,\n,8\nx,9\n\n007,2\n")
    assert [tuple(r) for r in read_edges(spark, path).collect()] == [(1, 2), (3, 4), (7, 2)]


def _link_folder(spark, scratch):
    folder = f"{scratch}/tables"
    links = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 3), (4, 0), (6, 0), (6, 6), (0, 2)]
    spark.createDataFrame(links, "from_page BIGINT, to_page BIGINT").write.parquet(f"{folder}/page_links.parquet")
    spark.createDataFrame([(1, 0.4), (2, 0.3), (7, 0.3)], "page_id BIGINT, rank DOUBLE") \
        .write.parquet(f"{folder}/start_ranks.parquet")
    return folder


def test_snapshot_run_and_restart(spark, scratch):
    folder = _link_folder(spark, scratch)
    full = {r.id: r.rank for r in jobs.pagerank_snapshot_job(spark, folder, f"{scratch}/full").collect()}
    assert sum(full.values()) == pytest.approx(1.0)
    assert set(full) == {1, 2, 3, 4, 5, 6, 7}
    for step in range(1, 11):
        assert snapshots.complete_copy(spark, f"{scratch}/full", step) == f"{scratch}/full/{step}"

    stopped = f"{scratch}/stopped"
    jobs.pagerank_snapshots(spark, folder, stopped, iterations=3)
    partial = f"{stopped}/4"
    spark.range(2).selectExpr("concat(id, ',0.5') as value").write.text(partial)
    os.remove(f"{partial}/_SUCCESS")
    assert snapshots.last_complete_step(spark, stopped, 10) == 3
    resumed = {r.id: r.rank for r in jobs.pagerank_resume(spark, folder, stopped).collect()}
    assert resumed.keys() == full.keys()
    for k in full:
        assert resumed[k] == pytest.approx(full[k], rel=1e-12)
    assert os.path.exists(partial) and snapshots.last_complete_step(spark, stopped, 10) == 10
    again = {r.id: r.rank for r in jobs.pagerank_resume(spark, folder, stopped).collect()}
    assert again == resumed


def test_numbered_folders_are_whole_after_a_stop(spark, scratch):
    folder, stopped = _link_folder(spark, scratch), f"{scratch}/stopped"
    jobs.pagerank_snapshots(spark, folder, stopped, iterations=2)
    # what a run leaves that was stopped while writing step 3
    spark.range(2).selectExpr("concat(id, ',0.5') as value").write.text(f"{stopped}/_writing-stopped")
    jobs.pagerank_resume(spark, folder, stopped)
    for step in range(1, 11):
        assert read_ranks(spark, f"{stopped}/{step}").agg({"rank": "sum"}).first()[0] == pytest.approx(1.0)
    assert sorted(os.listdir(stopped)) == sorted(["_writing-stopped", *map(str, range(1, 11))])


def test_resume_without_snapshots_starts_from_stored(spark, scratch):
    folder = _link_folder(spark, scratch)
    full = {r.id: r.rank for r in jobs.pagerank_snapshot_job(spark, folder, f"{scratch}/a").collect()}
    fresh = {r.id: r.rank for r in jobs.pagerank_resume(spark, folder, f"{scratch}/b").collect()}
    assert fresh == pytest.approx(full)


def test_chain_graph_shape(spark):
    rows = sorted(tuple(r) for r in pr.chain_graph(spark, 3).collect())
    assert rows == [(1, 2), (2, 3), (3, 0), (4, 5), (5, 6), (6, 0), (7, 8), (8, 9), (9, 0)]


def test_reduce_side_job_files(spark, scratch):
    folder = f"{scratch}/tables"
    rows = [(1, 2, None), (1, 2, None), (2, 3, None), (3, 1, None), (60000, 1, None), (None, 2, None)]
    spark.createDataFrame(rows, "follower_id BIGINT, user_id BIGINT, followed_at TIMESTAMP") \
        .write.parquet(f"{folder}/follows.parquet")
    out = f"{scratch}/job"
    assert jobs.triangle_reduce_side_job(spark, folder, out).first().triangles == 2
    closing = read_lines(spark, f"{out}/closing").collect()
    assert sorted(r.value for r in closing) == ["1,2", "2,3", "2,3", "3,1", "3,1"]
    assert read_lines(spark, f"{out}/total").first().value == "Total,2"
    assert jobs.triangle_replicated_job(spark, folder).first().triangles == 1
