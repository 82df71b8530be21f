"""The landing zone: daily snapshots of the source tables, partitioned by day.

Each table lives under ``<root>/<table>/dt=<yyyy-MM-dd>/`` in the landing
column types (money and fractions as double, credentials and generated
columns omitted).  Writing a day replaces exactly that day, also with an
empty snapshot; other days stay untouched.  Readers apply the landing schema
instead of inferring it, so ``dt`` stays a ``yyyy-MM-dd`` string.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.changes import row_changes
from vitrine.schemas import SOURCE_SCHEMAS, landing_schema
from vitrine.sources.tables import is_missing_path

PARTITION = "dt"


def _check_day(day: str) -> str:
    dt_.date.fromisoformat(day)
    if len(day) != 10:
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}")
    return day


def conform_landing(df: DataFrame, table: str) -> DataFrame:
    """Project and cast a source table to its landing contract.

    Columns are taken in contract order; a contract column the source lacks
    becomes a typed null.  Columns outside the contract (credentials,
    generated search text) are not selected and so never read.
    """
    present = set(df.columns)
    cols = []
    for f in landing_schema(table).fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def snapshot_path(root: str, table: str, day: str) -> str:
    return f"{root.rstrip('/')}/{table}/{PARTITION}={_check_day(day)}"


def write_snapshot(df: DataFrame, root: str, table: str, day: str) -> str:
    """Write one day's snapshot of one table, replacing that day only.

    The day's own folder is overwritten instead of using dynamic partition
    overwrite, which would keep the old rows when the new snapshot is empty.
    """
    path = snapshot_path(root, table, day)
    conform_landing(df, table).write.mode("overwrite").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, table: str,
                  start: str, end: str) -> DataFrame:
    """Rows of the days ``start`` to ``end`` (inclusive) of one landing table.

    The landing schema plus ``dt string`` is applied, and the day filter on
    the partition column prunes every other day's folder.
    """
    start, end = _check_day(start), _check_day(end)
    schema = T.StructType(
        landing_schema(table).fields + [T.StructField(PARTITION, T.StringType(), True)]
    )
    try:
        df = (
            spark.read.schema(schema)
            .option("basePath", f"{root.rstrip('/')}/{table}")
            .parquet(f"{root.rstrip('/')}/{table}/{PARTITION}=*")
        )
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        # No day of this table has been written yet.
        df = spark.createDataFrame([], schema)
    return df.where((F.col(PARTITION) >= start) & (F.col(PARTITION) <= end))


def restore_source_types(df: DataFrame, table: str) -> DataFrame:
    """A landing table with the source's column types again.

    Money and fractions stored as double are cast back to their exact
    decimals (a two-place amount survives the round trip through a double),
    so no arithmetic downstream runs on doubles.  The partition column and
    any column the source does not declare are dropped.
    """
    declared = {f.name: f.dataType for f in SOURCE_SCHEMAS[table].fields}
    return df.select(*[F.col(c).cast(declared[c]).alias(c) for c in df.columns if c in declared])


def read_day_as_source(spark: SparkSession, root: str, table: str, day: str) -> DataFrame:
    """One day's snapshot of a table, typed as the source, ready for its Silver model.

    Each day is a full copy, so a Silver layer is fed exactly one day.
    """
    return restore_source_types(read_snapshot(spark, root, table, day, day), table)


def snapshot_changes(spark: SparkSession, root: str, table: str, before: str, after: str) -> DataFrame:
    """Rows of a landing table added, removed or changed between two days, by its key (the first column)."""
    days = [read_snapshot(spark, root, table, day, day).drop(PARTITION) for day in (before, after)]
    return row_changes(*days, key=days[0].columns[0])
