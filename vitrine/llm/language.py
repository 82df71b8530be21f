"""Language identification by rank-order profiles of letter sequences.

A language's profile is its most frequent runs of one to three bytes of letters
(a word's edge counts as a blank).  A text gets the language whose profile its
own most frequent runs match best: the out-of-place distance sums how far apart
the ranks of each run are, and a run that a profile lacks counts as ``PROFILE``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import text as tx

#: Runs in a profile.
PROFILE = 300
UNKNOWN = "und"
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class Profiles(NamedTuple):
    languages: list[str]
    runs: np.ndarray   # sorted runs of all profiles
    ranks: np.ndarray  # languages x runs; PROFILE where the profile lacks the run


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, run) of each run of letters; a run's value tells its length too."""
    data, offsets = tx.utf8(pc.utf8_lower(column))
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    letter = _LETTER[data]
    value = np.where(letter, data, 32).astype(np.uint64)
    rows, runs = [row[letter]], [value[letter]]
    for width in (2, 3):
        n = max(0, len(data) - width + 1)
        inner = letter[width - 2:][:n] if width == 3 else letter[:n] | letter[1:][:n]
        one = inner & (row[:n] == row[width - 1:][:n])
        run = np.zeros(n, np.uint64)
        for k in range(width):
            run = (run << np.uint64(8)) | value[k:k + n]
        rows.append(row[:n][one])
        runs.append(run[one])
    return np.concatenate(rows), np.concatenate(runs)


def _count_runs(batches):
    """Rows (language, run, n) of (text, language) batches."""
    for batch, column in tx.text_blocks(batches, 0):
        names = batch.column(1).dictionary_encode()
        row, run = _runs(column)
        code = names.indices.to_numpy(zero_copy_only=False).astype(np.uint64)[row.astype(np.int64)]
        keys, counts = np.unique((code << np.uint64(24)) | run, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array((keys >> np.uint64(24)).astype(np.int64))),
             pa.array((keys & np.uint64(0xFFFFFF)).astype(np.int64)), pa.array(counts)],
            ["language", "run", "n"])


def fit(documents: DataFrame) -> Profiles:
    """Profiles of every language in ``documents`` (text, lang); null texts and languages teach nothing."""
    counts = (documents.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count_runs, "language string, run long, n long")
              .groupBy("language", "run").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "run")
    best = (counts.withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < PROFILE).select("language", "run", "rank").toPandas())
    languages, runs = sorted(best["language"].unique()), np.unique(best["run"].to_numpy(np.uint64))
    ranks = np.full((len(languages), len(runs)), PROFILE)
    ranks[np.searchsorted(languages, best["language"]) if languages else [],
          np.searchsorted(runs, best["run"].to_numpy(np.uint64))] = best["rank"]
    return Profiles(languages, runs, ranks)


def out_of_place(profiles: Profiles, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each text to each language (rows x languages), and how many runs were compared."""
    row, run = _runs(column)
    keys, counts = np.unique((row << np.uint64(24)) | run, return_counts=True)
    # Sort by row, then falling count, then run, as one number each.
    fewer = np.uint64((1 << 24) - 1) - np.minimum(counts, (1 << 24) - 1).astype(np.uint64)
    packed = np.sort(((keys >> np.uint64(24)) << np.uint64(48)) | (fewer << np.uint64(24)) | (keys & np.uint64(0xFFFFFF)))
    row = (packed >> np.uint64(48)).astype(np.int64)
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    rank = np.arange(len(row)) - bounds[row]
    kept = rank < PROFILE
    row, rank, run = row[kept], rank[kept], (packed & np.uint64(0xFFFFFF))[kept]
    at = np.minimum(np.searchsorted(profiles.runs, run), len(profiles.runs) - 1)
    known = profiles.runs[at] == run
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    apart = [tx.per_row(np.where(known, np.where(ranks[at] < PROFILE, np.abs(ranks[at] - rank), PROFILE), PROFILE), bounds)
             for ranks in profiles.ranks]
    return np.stack(apart, axis=1), np.diff(bounds)


def identify(profiles: Profiles, text: Column) -> Column:
    """Struct (lang, score) of a text.

    The score, 0 to 1, is 1 less the distance to the chosen profile as a share
    of the largest possible one.  Texts that are null or have no letter get
    ``und`` and 0; of equally near languages the first by name wins.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(column: pa.Array) -> pa.Array:
        p, chosen, scores = shared.value, [], []
        for _, part in tx.blocks(column):
            distance, compared = out_of_place(p, part)
            chosen.append(distance.argmin(axis=1))
            scores.append(1 - distance.min(axis=1) / np.maximum(compared * PROFILE, 1))
        index = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(p.languages, pa.string()).take(pa.array(index)),
             pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not profiles.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(nothing)


def identify_documents(documents: DataFrame) -> DataFrame:
    """Language of every document, by profiles of three quarters of them.

    Rows with crc32(doc_id) mod 4 = 2 are held out of the learning.  Returns
    doc_id, held_out, lang_pred and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), identify(profiles, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
