"""Bloom filters built by Spark and read by tasks as one small bit array.

A filter has a fixed number of bits, chosen by the caller, so it can be
broadcast whatever the number of keys; more keys only let more others pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text as tx

#: 4 MB, enough for about ten million keys at a few false positives in a hundred.
PRUNING_BITS = 1 << 25


def bit_positions(hashes: np.ndarray, bits: int, probes: int, level: int = 0) -> np.ndarray:
    """The bits of 64-bit key hashes, one row per probe; each level deals the keys anew."""
    unsigned = hashes.view(np.uint64)
    if level:
        unsigned = tx.mix(unsigned + np.uint64(level))
    low, high = unsigned & np.uint64(0xFFFFFFFF), (unsigned >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(k) * high) % np.uint64(bits) for k in range(probes)])


def build(hashes: DataFrame, bits: int, probes: int, level: int = 0) -> np.ndarray:
    """The filter of a one-column table of 64-bit hashes, as 64-bit words."""

    def positions(batches):
        seen = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            keys = batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
            at = bit_positions(keys, bits, probes, level).ravel()
            np.bitwise_or.at(seen, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        filled = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(seen[filled].view(np.int64))], ["at", "word"])

    rows = (hashes.mapInArrow(positions, "at long, word long")
            .groupBy("at").agg(F.bit_or("word").alias("word")).toArrow())
    words = np.zeros(bits // 64, np.uint64)
    words[rows["at"].to_numpy()] = rows["word"].to_numpy().view(np.uint64)
    return words


def contains(words: np.ndarray, hashes: np.ndarray, probes: int, level: int = 0) -> np.ndarray:
    """Whether the filter may hold each hash; never false for one that it holds."""
    at = bit_positions(hashes, len(words) * 64, probes, level)
    return np.all((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1), axis=0)


def may_match(keys: DataFrame, column: Column, probes: int = 2) -> Column:
    """True for values that may be in the one-column table ``keys``.

    Put it before a join to keep most rows without a partner out of the
    shuffle.  Nulls and integers of any width are accepted.
    """
    name = keys.columns[0]
    words = keys.sparkSession.sparkContext.broadcast(
        build(keys.select(F.xxhash64(F.col(f"`{name}`").cast("long"))), PRUNING_BITS, probes))

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(contains(words.value, hashes.to_numpy(zero_copy_only=False), probes))

    return passes(F.xxhash64(column.cast("long")))
