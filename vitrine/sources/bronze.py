"""The Bronze layer: a full copy of every source table, credentials excluded.

Each run replaces every Bronze table's rows and schema, so a column the
source dropped disappears and no earlier rows remain.  Nothing is renamed,
cast, cleaned or deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.concurrency import run_concurrently
from vitrine.schemas import SENSITIVE_COLUMNS
from vitrine.sources.tables import read_table, table_path

LOAD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), False),
    T.StructField("columns_loaded", T.IntegerType(), False),
])


def exclude_sensitive(df: DataFrame, table: str,
                      denylist: dict[str, tuple[str, ...]] = SENSITIVE_COLUMNS) -> DataFrame:
    """Drop the table's credential columns right on the scan.

    The projection reaches the Parquet reader, so the excluded columns are
    never read.  Tables without such columns, or whose source no longer has
    them, pass unchanged.
    """
    banned = {c.lower() for c in denylist.get(table.lower(), ())}
    keep = [c for c in df.columns if c.lower() not in banned]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[F.col(f"`{c}`") for c in keep])


def extract_source(spark: SparkSession, source_folder: str, table: str) -> DataFrame:
    """A source table as stored, minus its credential columns."""
    return exclude_sensitive(read_table(spark, source_folder, table), table)


def load_replace(df: DataFrame, target: str) -> None:
    """Replace the dataset at ``target`` with ``df``: rows and schema."""
    df.write.mode("overwrite").parquet(target)


def bronze_load(spark: SparkSession, source_folder: str, bronze_folder: str,
                tables: Iterable[str]) -> DataFrame:
    """Copy each source table of a folder in full into ``bronze_folder``; see ``load_frames``."""
    frames = run_concurrently([lambda t=t: (t, extract_source(spark, source_folder, t)) for t in tables])
    return load_frames(spark, dict(frames), bronze_folder)


def load_frames(spark: SparkSession, frames: dict[str, DataFrame], bronze_folder: str) -> DataFrame:
    """Write extracted tables, from files or a database, to ``bronze_folder``.

    Tables are independent, so their loads are submitted together.  Returns
    the load summary: one row per table with the rows and columns written,
    counted from the written Bronze table so the summary reports what is
    stored, not what was meant to be.
    """
    def load(table: str) -> tuple[str, int, int]:
        target = table_path(bronze_folder, table)
        load_replace(exclude_sensitive(frames[table], table), target)
        stored = spark.read.parquet(target)
        return table.lower(), stored.count(), len(stored.columns)

    summary = run_concurrently([lambda t=t: load(t) for t in frames])
    return spark.createDataFrame(summary, LOAD_SUMMARY_SCHEMA)
