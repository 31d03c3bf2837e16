"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["text_lines", "doc_versions", "course_lines", "mark_events", "search_log", "final_course_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        if s_rows == d_rows:
            return None
    elif Counter(s_rows) == Counter(d_rows):
        return None
    only_s = list((Counter(s_rows) - Counter(d_rows)).elements())[:5]
    only_d = list((Counter(d_rows) - Counter(s_rows)).elements())[:5]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark-only {only_s!r} duckdb-only {only_d!r}"
