"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("box_scores", "team_games", "stat_files", "award_pages", "player_directory",
          "leagues", "class_maps")


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, tol: float = 1e-6):
    got = rows_of_spark(df)
    want_raw, cols = duck(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    want = [tuple(_norm(x) for x in r) for r in want_raw]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
