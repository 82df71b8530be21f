"""Each order's current status, kept from the status-change log read as a stream.

The log may deliver rows late, out of ``changed_at`` order, and exact copies
more than once.  The stream is deduplicated on ``history_id`` (copies are
equal in that id) and then aggregated per order with an order-independent
reduction: the latest ``(changed_at, history_id)`` wins, and the change count
is the number of distinct ids.  Both are state in Spark's state store,
checkpointed with the stream's progress, so a restart resumes without loss
or repeats and the result does not depend on arrival order or batch sizes.

Each micro-batch's updated orders are written to a folder named by its batch
id, replacing that folder if the batch is replayed after a failure; the
current status of an order is its row in the latest batch that touched it.
``compact_status`` folds the batches into a snapshot so reads stay bounded:
readers take the newest snapshot plus the batches written after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import is_missing_path

HISTORY_SCHEMA = T.StructType([
    T.StructField("history_id", T.LongType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("note", T.StringType(), True),
    T.StructField("changed_at", T.TimestampType(), True),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("changed_at", T.TimestampType(), True),
    T.StructField("n_changes", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
])
SNAPSHOT_SCHEMA = T.StructType(RESULT_SCHEMA.fields + [T.StructField("upto", T.LongType(), True)])

UPDATES = "updates"
SNAPSHOTS = "snapshots"


def read_history_stream(spark: SparkSession, folder: str, file_pattern: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The status-change log under ``folder`` as a stream of new files.

    Files are found at any depth (batches often land as folders of part
    files) and only those whose name matches ``file_pattern`` are read.
    """
    reader = (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def latest_status_updates(history: DataFrame) -> DataFrame:
    """Streaming aggregate: per order, the latest change and the distinct-change count."""
    unique = history.dropDuplicates(["history_id"])
    latest = F.max(F.struct("changed_at", "history_id", "status")).alias("latest")
    return unique.groupBy("order_id").agg(latest, F.count(F.lit(1)).alias("n_changes"))


def run_status_stream(history: DataFrame, output_folder: str, checkpoint_folder: str,
                      available_now: bool = True) -> None:
    """Run (or resume) the stream until the available input is processed."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "order_id",
            F.col("latest.status").alias("status"),
            F.col("latest.changed_at").alias("changed_at"),
            F.col("n_changes").cast(T.LongType()).alias("n_changes"),
        )
        out.write.mode("overwrite").parquet(
            f"{output_folder.rstrip('/')}/{UPDATES}/batch_id={batch_id}"
        )

    writer = (
        latest_status_updates(history).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_folder)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _latest_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    """Each order's row from the latest batch that touched it, with that batch id."""
    root = output_folder.rstrip("/")
    snapshots = _read_or_empty(spark, SNAPSHOT_SCHEMA, f"{root}/{SNAPSHOTS}")
    upto = snapshots.agg(F.max("upto")).first()[0]
    updates = _read_or_empty(spark, RESULT_SCHEMA, f"{root}/{UPDATES}")
    if upto is not None:
        snapshots = snapshots.where(F.col("upto") == upto).drop("upto")
        rows = snapshots.unionByName(updates.where(F.col("batch_id") > upto))
    else:
        rows = updates
    newest = F.max_by(F.struct("status", "changed_at", "n_changes", "batch_id"), F.col("batch_id"))
    return rows.groupBy("order_id").agg(newest.alias("s")).select(
        "order_id", "s.status", "s.changed_at", "s.n_changes", "s.batch_id"
    )


def current_status(spark: SparkSession, output_folder: str) -> DataFrame:
    """The current status table: each order's row from the latest batch that updated it.

    The batch id comes from the ``batch_id=<n>`` folder names, read as a
    partition column; only the newest snapshot and the batches after it
    are read.
    """
    return _latest_rows(spark, output_folder).drop("batch_id")


def compact_status(spark: SparkSession, output_folder: str) -> int | None:
    """Fold every written batch into a new snapshot; run while the stream is stopped.

    Returns the last batch id the snapshot covers (None when nothing was
    written).  Batch folders are left in place; readers skip those the
    newest snapshot covers.
    """
    root = output_folder.rstrip("/")
    updates = _read_or_empty(spark, RESULT_SCHEMA, f"{root}/{UPDATES}")
    upto = updates.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    _latest_rows(spark, output_folder).write.mode("overwrite").parquet(
        f"{root}/{SNAPSHOTS}/upto={upto}"
    )
    return int(upto)


def order_status_latest(spark: SparkSession, history_folder: str, work_folder: str,
                        file_pattern: str = "*") -> DataFrame:
    """Stream the log under ``history_folder`` to the end and return the current status."""
    history = read_history_stream(spark, history_folder, file_pattern)
    output = f"{work_folder.rstrip('/')}/status"
    run_status_stream(history, output, f"{work_folder.rstrip('/')}/checkpoint")
    return current_status(spark, output)

