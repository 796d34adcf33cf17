"""Compare a Spark result with DuckDB running a reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(df, base_dir: str, sql: str, limit_report: int = 5) -> int:
    spark_rows = normalized(df.collect())
    names, duck = duckdb_rows(base_dir, sql)
    duck_rows = normalized(duck)
    assert list(df.columns) == names, (df.columns, names)
    if spark_rows != duck_rows:
        s_set, d_set = set(spark_rows), set(duck_rows)
        only_s = [r for r in spark_rows if r not in d_set][:limit_report]
        only_d = [r for r in duck_rows if r not in s_set][:limit_report]
        raise AssertionError(
            f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
            f"only spark: {only_s}\nonly duckdb: {only_d}")
    return len(spark_rows)
