"""Reading the shop's tables and choosing where jobs write.

A *table folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet``; the raw extract, Bronze and each Gold run all
use that layout, so the same reader serves every layer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitrine.concurrency import run_concurrently
from vitrine.schemas import CORE_SOURCE_TABLES, OPTIONAL_SOURCE_TABLES


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table as stored in ``folder``, with its stored schema."""
    return spark.read.parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Several tables of ``folder`` at once, keyed by name.

    Opening a table lists its files and reads Parquet footers; the tables
    are opened concurrently, which matters on object stores.
    """
    frames = run_concurrently([lambda t=t: read_table(spark, folder, t) for t in tables])
    return dict(zip(tables, frames))


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_exists(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether ``folder`` holds the table.  Only file metadata is touched."""
    try:
        spark.read.parquet(table_path(folder, table)).schema
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False
    return True


def present_tables(spark: SparkSession, folder: str) -> list[str]:
    """The core source tables plus whichever optional ones ``folder`` holds."""
    found = run_concurrently([lambda t=t: table_exists(spark, folder, t) for t in OPTIONAL_SOURCE_TABLES])
    return list(CORE_SOURCE_TABLES) + [t for t, ok in zip(OPTIONAL_SOURCE_TABLES, found) if ok]


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate and scratch tables.

    It is the cluster's ``spark.checkpoint.dir``, else the folder set with
    ``SparkContext.setCheckpointDir``.  A session with neither is refused: a
    default folder could be local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect has no local context
        context = None
    if not root:
        root = context.getCheckpointDir() if context is not None else None
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    elif context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


#: Run folders named by this process; only these may be discarded.
_NAMED_HERE: set[str] = set()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used folder under the work root for one run of a job."""
    folder = f"{work_root(spark)}/vitrine/{purpose}/{uuid.uuid4().hex}"
    _NAMED_HERE.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a run folder that this process named itself, through Spark's own file system.

    Any other path is refused with ValueError.  Frames that read the folder fail from
    then on, so discard it only once everything built from it is stored.
    """
    if folder not in _NAMED_HERE:
        raise ValueError(f"{folder} was not made by this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _NAMED_HERE.discard(folder)


def keep(purpose: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table to a new run folder and reads it back.

    It cuts the lineage: executors that are lost later cost no recomputation, and
    several readers share one computation.
    """
    def store(frame: DataFrame) -> DataFrame:
        folder = new_run_folder(frame.sparkSession, purpose)
        frame.write.parquet(folder)
        return frame.sparkSession.read.schema(frame.schema).parquet(folder)

    return store
