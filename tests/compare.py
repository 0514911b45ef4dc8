"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tallyspark.sources.tables import TABLE_NAMES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits) if abs(v) < 1e12 else float(f"{v:.{float_digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    return v


def assert_same_rows(spark_df, data_dir: str, sql: str, float_digits: int = 6) -> int:
    """Assert both sides hold the same multiset of rows and columns."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = Counter(tuple(_norm(v, float_digits) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v, float_digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(want.values())
