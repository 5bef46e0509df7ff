"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("follows", "follow_lines", "page_links", "start_ranks", "posts")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def rows_of_spark(df, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def same_rows(spark_df, con, sql: str, digits: int = 9):
    """(ok, message): equal multisets of rows, doubles compared to ``digits`` significant digits."""
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    return False, (f"spark {len(got)} rows, sql {len(want)} rows; only spark: {sorted(gs - ws, key=repr)[:3]}; "
                   f"only sql: {sorted(ws - gs, key=repr)[:3]}")
