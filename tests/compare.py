"""Comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["txn_feed", "landing_txn", "feed_lines", "check_rules"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(c, int) else r[c]) for c in cols) for r in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """(equal, message) comparing a Spark DataFrame with the reference SQL."""
    cols, drows = duck_rows(data_dir, sql)
    srows = spark_df.collect()
    scols = spark_df.columns
    if [c.lower() for c in scols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark={scols} reference={cols}"
    a = Counter(tuple(_norm(x) for x in r) for r in srows)
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return False, (f"spark {len(srows)} rows, reference {len(drows)} rows\n only spark: {only_s}\n"
                   f" only reference: {only_d}")
