"""Building small source tables from Python rows for tests.

Rows give only the columns that matter; every other column of the
declared source schema is a typed null.  Timestamps are given as ISO
strings in UTC (``2026-09-01T10:00:00Z``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.schemas import SOURCE_SCHEMAS


def _value(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, T.TimestampType) and isinstance(v, str):
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    if isinstance(dtype, T.DecimalType) and not isinstance(v, Decimal):
        return Decimal(str(v))
    return v


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, f"{name} has no columns {unknown}"
    data = [tuple(_value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        table(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
