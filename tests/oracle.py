"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "posts", "comments", "dump_lines", "tsv_lines", "kv_entries", "kv_writes", "hotlist"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, round(float(v), 6)) if isinstance(v, decimal.Decimal) else (2, v)
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, dict):
        # DuckDB returns structs as dicts and Spark as rows: compare field values in order.
        return (5, tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_matches(df, base_dir: str, sql: str) -> None:
    """The Spark frame has the SQL's columns, in order, and the same multiset of rows."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize(df.collect())
    exp = normalize(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
