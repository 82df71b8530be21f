"""Stored runs of a table: publishing them, and removing those that newer ones replace."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.tables import discard, new_run_folder


@dataclass
class Run:
    """One stored copy of a table."""

    folder: str
    published: bool = False
    readers: int = 0
    stored: bool = True


class RunStore:
    """The runs that this process writes for one purpose, oldest first.

    A long refresh leaves a full copy at each step, which soon outgrows the data.  The
    store removes replaced and broken-off copies, but only its own, never a run of
    another process and never one that a reader holds.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self.runs: list[Run] = []

    def write(self, frame: DataFrame) -> Run:
        """Store ``frame`` as a new run, not yet published."""
        run = Run(new_run_folder(self._spark, self._purpose))
        self.runs.append(run)
        frame.write.parquet(run.folder)
        return run

    def publish(self, run: Run) -> None:
        """Make ``run`` the newest published one."""
        run.published = True
        self.runs.remove(run)
        self.runs.append(run)

    def read(self, run: Run) -> DataFrame:
        return self._spark.read.parquet(run.folder)

    def clean(self, keep: int = 2) -> list[Run]:
        """Delete all runs but the ``keep`` newest published ones and those with readers.

        Returns all runs deleted so far, so a repeated call deletes nothing and returns the same.
        """
        if keep < 1:
            raise ValueError("at least one published run is kept")
        newest = [id(r) for r in self.runs if r.published and r.stored][-keep:]
        for run in [r for r in self.runs if r.stored and not r.readers and id(r) not in newest]:
            discard(self._spark, run.folder)
            run.stored = False
        return [r for r in self.runs if not r.stored]
