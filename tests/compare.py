"""Compare a Spark DataFrame with rows from DuckDB as multisets of normalized rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "order_stream",
    "customer_stream",
    "order_archive",
    "customer_archive",
    "product_catalog",
    "customer",
    "orders",
    "lineitem",
    "part",
    "events",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"


def assert_same(df, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    assert collections.Counter(got) == collections.Counter(expected), diff(got, expected)
