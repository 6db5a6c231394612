"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("video_totals", "audience_splits", "audience_months", "daily_performance", "video_comments", "export_files", "country_codes")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return f
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (x == y or math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-12)):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y):
                return False
        elif x != y:
            return False
    return True


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows; otherwise a short description."""
    s = spark_rows(spark_df)
    cols, d = duck_rows(con, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    if s == d or (len(s) == len(d) and all(_close(a, b) for a, b in zip(s, d))):
        return None
    from collections import Counter

    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:limit]
    only_d = list((cd - cs).elements())[:limit]
    return f"{len(s)} spark rows vs {len(d)} sql rows; only spark: {only_s}; only sql: {only_d}"
