"""Extraction from the operational database over JDBC.

Each table is read in full (no cursor or filter) with the database's own
column types.  Tables are split into key ranges of about equally many rows, which
the executors read in parallel and in chunks; no row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import SOURCE_SCHEMAS
from vitrine.sources.bronze import exclude_sensitive

FETCH_SIZE = 50_000
#: Concurrent key ranges of one table's read.
PARTITIONS = 8
#: Share of a table's pages from which the ranges are derived.
SAMPLE_PERCENT = 1
#: Tables whose name in the database differs from their name here.
DATABASE_NAMES = {"shop_orders": "orders"}


def source_table(database_name: str) -> str:
    """The library's name of a database table."""
    return {there: here for here, there in DATABASE_NAMES.items()}.get(database_name, database_name)


def key_column(table: str) -> str:
    """The numeric key used to split a table's read: its first column."""
    return SOURCE_SCHEMAS[source_table(table)].fields[0].name


def read_options(url: str, table: str, schema: str, fetch_size: int, properties: dict[str, str]) -> dict[str, str]:
    """Spark's JDBC options for a whole table under its database name."""
    name = DATABASE_NAMES.get(table, table)
    return {"url": url, "dbtable": f"{schema}.{name}" if schema else name, "fetchsize": str(fetch_size), **properties}


def bounds_query(table: str, key: str, partitions: int, sample_percent: float | None = SAMPLE_PERCENT) -> str:
    """SQL that the database runs to cut a table's key into ranges with equally many rows.

    It takes quantiles of a sample of the table's pages, so no key is read in full, by
    the database or by Spark, and gaps or crowds among the keys do not matter.
    """
    shares = ", ".join(str(round(k / partitions, 6)) for k in range(1, partitions))
    sample = f" TABLESAMPLE SYSTEM ({sample_percent})" if sample_percent is not None else ""
    return f"SELECT unnest(percentile_disc(ARRAY[{shares}]) WITHIN GROUP (ORDER BY {key})) AS bound FROM {table}{sample}"


def key_ranges(key: str, bounds: Iterable[int | None]) -> list[str]:
    """One condition per range; together they select every row once, null keys included.

    Without bounds (a small table whose sample is empty) one condition selects all.
    """
    cuts = sorted({b for b in bounds if b is not None})
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} <= {cuts[0]} OR {key} IS NULL", *inner, f"{key} > {cuts[-1]}"]


def extract_jdbc(spark: SparkSession, url: str, tables: Iterable[str], schema: str = "public",
                 fetch_size: int = FETCH_SIZE, partitions: int = PARTITIONS,
                 properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """One DataFrame per table of the allow-list, credentials excluded, for ``layers.refresh``.

    The database first cuts each table into ``partitions`` ranges of its key that hold
    about as many rows each; the executors then read one range per task.
    """
    out = {}
    for table in map(source_table, tables):
        options = read_options(url, table, schema, fetch_size, properties or {})
        name, key = options.pop("dbtable"), key_column(table)
        bounds: list[int | None] = []
        if partitions > 1:
            asked = spark.read.format("jdbc").options(**options, query=bounds_query(name, key, partitions)).load()
            bounds = [row[0] for row in asked.collect()]
        rest = {k: v for k, v in options.items() if k != "url"}
        out[table] = exclude_sensitive(spark.read.jdbc(url, name, predicates=key_ranges(key, bounds), properties=rest), table)
    return out
