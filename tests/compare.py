"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime
import decimal
import math

import duckdb

from stayledger.sources.schemas import SCHEMAS


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def same(spark_rows: list[tuple], duck_rows: list[tuple]) -> bool:
    a = spark_rows
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    return a == b


def assert_same(df, root: str, sql: str):
    got = rows(df)
    want = sorted((tuple(_norm(x) for x in r) for r in duck(root, sql)), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
