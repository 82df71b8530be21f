"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.tables import discard, new_run_folder

_FOLDERS: list[str] = []


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    It cuts the lineage: executors that are lost later cost no recomputation,
    and several readers share one computation.
    """
    folder = new_run_folder(frame.sparkSession, purpose)
    _FOLDERS.append(folder)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def release(spark: SparkSession) -> None:
    """Delete all tables that this process stored with ``stored`` so far.

    Call it between steps, once the results of the step before are written elsewhere:
    frames that still read a stored table fail afterwards.
    """
    while _FOLDERS:
        discard(spark, _FOLDERS.pop())
