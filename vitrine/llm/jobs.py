"""One job per corpus operator: ``job(spark, folder) -> DataFrame`` over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import (
    decontamination, language, line_dedup, line_rules, near_duplicates, packing, quality_model, sharding, toxicity, url_filter,
)
from vitrine.sources.tables import read_table


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score and verdict of every document."""
    return quality_model.judge_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of exact and near copies of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.judge_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.identify_documents(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and batch of every document."""
    return packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard(read_table(spark, folder, "documents"))
