"""Batches of texts of like length, with the least padding.

The lengths of all texts are counted, and dynamic programming finds the bucket
boundaries for which padding every text to the end of its bucket costs fewest
tokens.  Each bucket is then cut into batches within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Texts and tokens that are batched together in one task, about; each such shard may end in one part-filled batch.
SHARD_ROWS, SHARD_TOKENS = 20_000, 4_000_000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def best_boundaries(length: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """Ends of at most ``buckets`` buckets over rising lengths, ``count`` texts each, that minimise padding.

    The best start of a bucket never moves back as its end moves on, so each round
    settles the middle end first and then searches on both sides of its start only.
    """
    n = len(length)
    if not n:
        return []
    counts, totals = np.concatenate(([0], np.cumsum(count))), np.concatenate(([0], np.cumsum(length * count)))
    least = np.concatenate(([0.0], length * counts[1:] - totals[1:]))  # all in one bucket
    cuts = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        following, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64)
        open_ranges = [(1, n, 0, n - 1)]
        while open_ranges:
            first, last, low, high = open_ranges.pop()
            if first > last:
                continue
            end = (first + last) // 2
            starts = slice(low, min(end - 1, high) + 1)
            padded = least[starts] + length[end - 1] * (counts[end] - counts[starts]) - (totals[end] - totals[starts])
            best = int(padded.argmin())
            following[end], cut[end] = padded[best], low + best
            open_ranges += [(first, end - 1, low, low + best), (end + 1, last, low + best, high)]
        least = following
        cuts.append(cut)
    ends, end = [], n
    for cut in reversed(cuts):
        if end:
            ends.append(int(length[end - 1]))
            end = int(cut[end])
    return sorted(ends)


def pack(documents: DataFrame, length: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """``documents`` with n_tokens, padded_to, shard and batch.

    Rows equal in the last three form a batch: together, padded to ``padded_to``,
    they stay within ``budget``; a text that is longer on its own is a batch of one.
    Null and empty texts have length 0 and are kept, and rows with equal ids are ordered by text.  Columns of these names are replaced.
    """
    documents = documents.drop("n_tokens", "padded_to", "shard", "batch")
    sized = documents.withColumn("n_tokens", (word_count(F.col("text")) if length is None else length).cast("long"))
    lengths = sized.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("n")).orderBy("length").toPandas().astype(float)
    ends = best_boundaries(lengths["length"].to_numpy(), lengths["n"].to_numpy(), buckets) or [0]
    sizes = []
    for before, end in zip([-1, *ends], ends):
        inside = lengths[(lengths["length"] <= end) & (lengths["length"] > before)]
        sizes.append(max(inside["n"].sum() / SHARD_ROWS, (inside["n"] * inside["length"]).sum() / SHARD_TOKENS))
    padded, shards = F.lit(ends[-1]), F.lit(1)
    for end, size in reversed(list(zip(ends, sizes))):
        inside = F.col("n_tokens") <= end
        padded = F.when(inside, end).otherwise(padded)
        shards = F.when(inside, int(size) + 1).otherwise(shards)
    order = Window.partitionBy("padded_to", "shard").orderBy("doc_id", F.xxhash64("text"))
    return (sized.withColumn("padded_to", padded.cast("long"))
            .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), shards).cast("int"))
            .withColumn("batch", F.floor((F.row_number().over(order) - 1)
                                         / F.greatest(F.floor(F.lit(budget) / F.greatest("padded_to", F.lit(1))), F.lit(1))).cast("int")))
