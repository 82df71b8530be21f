"""From raw documents to training batches, in five stages.

Each stage is ``(spark, docs, folder) -> DataFrame``.  ``docs`` is what the stage
before it kept; ``folder`` holds the tables labels and benchmark.  All but the
last return the columns of documents.  A stage starts by deleting what the one before
stored on its way, so its result must be written by then, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contaminated
from vitrine.llm.line_dedup import without_repeated_lines
from vitrine.llm.near_duplicates import one_per_class
from vitrine.llm.packing import pack
from vitrine.llm.storage import release, stored
from vitrine.llm.toxicity import fit, toxicity
from vitrine.sources.tables import keep, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under one half.

    Each half of the texts is scored by a model that learnt from the labels of the
    other half, so no text is judged by its own label.  Null and empty texts stay, and
    copies of a text share its verdict.
    """
    release(spark)
    labels, half = read_table(spark, folder, "labels"), F.pmod(F.xxhash64("text"), F.lit(2))
    halves = [docs.where(half == k) for k in (0, 1)]
    models = [fit(part, labels) for part in halves]
    scored = toxicity(models[1], halves[0]).unionByName(toxicity(models[0], halves[1]))
    toxic = stored(scored.where("score >= 0.5").select("node").distinct(), "toxic")
    return docs.join(toxic, F.xxhash64(docs["text"]) == toxic["node"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has; those that had no other line go.

    Null texts and lines without a word stay.
    """
    release(spark)
    cleaned = without_repeated_lines(docs)
    emptied = F.coalesce(F.exists("matches", lambda m: m["removed"]), F.lit(False)) & ~F.col("text").rlike(r"\S")
    cleaned = cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one of smallest id; null ids come last.

    Of all null texts one stays, and one of all empty ones.
    """
    release(spark)
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Rows are known by id and text, so one with a null or repeated id is judged by its
    own text.  Null texts stay.
    """
    release(spark)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaks = contaminated(rows, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    leaks = stored(leaks, "leaks")
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak"], "left_anti")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their length bucket and batch."""
    release(spark)
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(f"pipeline-{name.replace(' ', '-')}")(stage(spark, docs, folder))
    return docs
