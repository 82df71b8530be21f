"""Comparing a Spark query with its DuckDB reference SQL.

Both sides are normalised to plain Python values: instants become UTC
wall-clock datetimes without zone, and rows are compared as multisets
(or in order, for queries whose order is part of their result).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitrine.functions.time import utc_wall_clock

LIBRARY = Path(__file__).resolve().parent.parent / "vitrine"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(LIBRARY.rglob("*.sql"))}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(utc_wall_clock(df, f.name).alias(f.name))
        else:
            cols.append(df[f.name])
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    actual = spark_rows(df)
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
