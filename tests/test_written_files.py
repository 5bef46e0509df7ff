"""The files that jobs write, read as plain lines, and small results counted by hand."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from quiver.plans import accounts, follow_graph, jobs, link_ranking, post_text

# made-up edge lines, some of them broken on purpose
LINES = [("a.csv", 1, "follower_id,user_id"), ("a.csv", 2, "1,7"), ("a.csv", 3, "2,007"), ("a.csv", 4, ""),
         ("b.csv", 1, "1;7"), ("b.csv", 2, "3\t7,9"), ("b.csv", 3, "01\t7"), ("b.csv", 4, "4, 7"),
         ("b.csv", 5, "3,7,5,10"), ("b.csv", 6, "9,100")]
NEW, OLD = dt.datetime(2026, 7, 1), dt.datetime(2026, 4, 1)
FOLLOWS = [(1, 2, OLD), (1, 2, NEW), (2, 1, OLD), (2, 3, NEW), (3, 3, OLD), (None, 2, OLD), (2, 4, None)]
# made-up posts
POSTS = [(1, 2, NEW, "en", "a b\nc b"), (2, 2, OLD, None, "b"), (2, 2, OLD, None, "b"), (3, 3, OLD, "en", "x  ")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
            ("follow_lines", LINES, "path STRING, line_no BIGINT, value STRING"),
            ("follows", FOLLOWS, "follower_id BIGINT, user_id BIGINT, followed_at TIMESTAMP"),
            ("posts", POSTS, "post_id BIGINT, user_id BIGINT, posted_at TIMESTAMP, lang STRING, body STRING"),
            ("page_links", [(1, 5), (5, 6), (7, 6), (6, 0), (5, 5)], "from_page BIGINT, to_page BIGINT")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _files(folder):
    """The lines of every text file in ``folder`` that has any."""
    texts = [open(path, newline="").read() for path in sorted(glob.glob(f"{folder}/part-*"))]
    return [text.removesuffix("\n").split("\n") for text in texts if text]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_follower_count_files(spark, tables, scratch):
    jobs.follower_count_tsv_job(spark, tables, f"{scratch}/tsv")
    files = _files(f"{scratch}/tsv")
    assert all(lines == sorted(lines, key=lambda line: line.split("\t")[0]) for lines in files)
    assert set(sum(files, [])) == {" 7\t1", "007\t1", "100\t1", "10\t1", "7\t2", "9\t1", "user_id\t1"}
    jobs.follower_count_tuple_job(spark, tables, f"{scratch}/tuples")
    assert sorted(sum(_files(f"{scratch}/tuples"), [])) == sorted(
        ["(,1)", "( 7,1)", "(007,1)", "(01\t7,1)", "(10,1)", "(100,1)", "(1;7,1)", "(7,1)", "(9,1)", "(user_id,1)"])


def test_token_and_total_files(spark, tables, scratch):
    jobs.last_token_count_job(spark, tables, f"{scratch}/tokens")
    assert sorted(sum(_files(f"{scratch}/tokens"), [])) == ["(b,4)", "(x,1)"]
    jobs.two_hop_total_job(spark, tables, f"{scratch}/total")
    # through 1: 1 * 2, through 2: 2 * 3, through 3: 2 * 1
    assert _files(f"{scratch}/total") == [["Total\t10"]]


def test_small_follow_graph_by_hand(spark, tables):
    assert _rows(follow_graph.reverse_edges(spark, tables)) == [(1, 2), (2, 1), (2, 1), (3, 2), (3, 3), (4, 2)]
    assert _rows(follow_graph.distinct_edges(spark, tables)) == [(1, 2), (2, 1), (2, 3), (2, 4), (3, 3)]
    assert _rows(follow_graph.follower_count_histogram(spark, tables)) == [(1, 2), (2, 2)]
    assert _rows(link_ranking.uniform_ranks(spark, tables)) == [(i, 0.25) for i in (1, 5, 6, 7)]
    assert _rows(link_ranking.page_click_depth(spark, tables)) == [(1, 0), (5, 1), (6, 2), (7, None)]
    assert _rows(post_text.last_token_counts_by_lang(spark, tables)) == [("en", "b", 2), ("en", "x", 1), (None, "b", 2)]


def test_accounts_by_hand(spark, tables):
    assert _rows(accounts.who_to_follow(spark, tables)) == [(1, 1, 3, 1), (1, 2, 4, 1)]
    assert _rows(accounts.friend_groups(spark, tables)) == [(1, 1, 2), (2, 1, 2)]
    # 1 follows 2 since April: both posts; 3 follows itself; 2 follows 3 only since July
    assert _rows(accounts.home_timelines(spark, tables)) == [(1, 2, 1), (3, 1, 1)]
    ranks = {r.id: (r.old_rank, r.new_rank) for r in accounts.pagerank_refresh_job(spark, tables).collect()}
    assert set(ranks) == {1, 2, 3, 4} and ranks[4][0] is None
    assert sum(new for _, new in ranks.values()) == pytest.approx(1.0)
    # before the cutoff: 1 and 2 follow each other, 3 follows itself
    assert [ranks[i][0] for i in (1, 2, 3)] == pytest.approx([1 / 3] * 3)
