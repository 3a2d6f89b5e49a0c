"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(value, float_digits: int = 5):
    """A hashable, type-neutral form of a value from either engine."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple((k, normal(v, float_digits)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, float_digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if value == int(value) and abs(value) < 1e15:
            return ("n", str(int(value)))
        return ("f", float(f"{value:.{float_digits}g}"))
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, sql: str, tables_dir: str, float_digits: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows under the same column names."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(normal(v, float_digits) for v in r) for r in s_rows), key=repr)
    b = sorted((tuple(normal(v, float_digits) for v in r) for r in d_rows), key=repr)
    if a == b:
        return None
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return f"rows differ: {len(a)} vs {len(b)}; spark only {only_a}; sql only {only_b}"
