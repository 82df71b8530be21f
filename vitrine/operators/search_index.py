"""A stored index from word to products, so that a search reads only the words asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import TOKEN_PATTERN, fold_query

#: Folders among which words are dealt, and files in each, so that a very common word does not fill one task.
BUCKETS, FILES = 32, 4


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_entries(products: DataFrame) -> DataFrame:
    """(word, product_id, occurrences, in_name, name): every word of each product's name and description.

    Words are runs of Unicode letters or digits in lower case; one longer than three
    characters that ends in ``s`` is also entered without it.
    """
    def tokens(column: str, in_name: bool) -> Column:
        found = F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
        return F.transform(found, lambda t: F.struct(t.alias("token"), F.lit(in_name).alias("in_name")))

    found = products.select("product_id", "name", F.explode(F.concat(tokens("name", True), tokens("description", False))).alias("t"))
    token = F.col("t.token")
    singular = F.when((F.length(token) > 3) & token.endswith("s"), F.substring(token, F.lit(1), F.length(token) - 1))
    return (found.select("product_id", "name", "t.in_name", F.explode(F.array_compact(F.array(token, singular))).alias("word"))
            .groupBy("word", "product_id").agg(F.count(F.lit(1)).alias("occurrences"), F.max("in_name").alias("in_name"), F.first("name").alias("name")))


def write_index(entries: DataFrame, path: str) -> None:
    """Store ``entries`` in one folder per bucket of words, sorted by word within each file."""
    (entries.withColumn("bucket", _bucket(F.col("word")))
     .repartition("bucket", F.pmod(F.xxhash64("product_id"), F.lit(FILES)))
     .sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index."""
    return _stored(spark, path).select("word", "product_id", "occurrences", "in_name")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, product_id long, occurrences long, in_name boolean, name string, bucket int").parquet(path)


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Products that hold every word of ``query``, as ``audit.search_products`` finds them.

    Only the folders that can hold these words are read.  An empty query matches nothing.
    """
    wanted = fold_query(query)
    forms = sorted({form for word in wanted for form in word})
    if not forms:
        return _stored(spark, path).where(F.lit(False)).select("product_id", "name")
    buckets = [r[0] for r in spark.createDataFrame([(f,) for f in forms], "word string").select(_bucket(F.col("word"))).distinct().collect()]
    found = _stored(spark, path).where(F.col("bucket").isin(buckets) & F.col("word").isin(forms))
    complete = F.lit(True)
    for word in wanted:
        complete = complete & F.arrays_overlap("words", F.array(*map(F.lit, word)))
    return (found.groupBy("product_id").agg(F.first("name").alias("name"), F.collect_set("word").alias("words"))
            .where(complete).select("product_id", "name"))
