"""Text quality learnt without labels.

Simple heuristics vote good, bad or nothing on each text.  Expectation
maximisation over the counts of vote patterns estimates how often each of them
is right, and with that the probability that a text with given votes is good.
Those probabilities train a linear scorer on hashed three-character shapes,
which also judges texts on which the heuristics are silent or at odds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as tx

#: name: (bad from, good up to) of a share per word or letter; the reverse order means that low is bad.
LABELLERS = {
    "symbols": (0.30, 0.03),        # symbol characters per word
    "separators": (0.30, 0.02),     # bars per word
    "capitals": (0.50, 0.12),       # capitals per ASCII letter
    "exclamations": (0.30, 0.03),   # exclamation marks per word
    "repetition": (0.30, 0.05),     # words equal to the one before
    "echoes": (0.30, 0.05),         # words equal to the last but one
    "short_words": (0.08, 0.18),    # words of up to three bytes
    "letters": (0.80, 0.92),        # letters and digits per byte that is not blank
}
SHAPES = 512
#: Texts, at most, on which the linear scorer is trained.
TRAINING_ROWS = 20_000
_SYMBOL, _BAR, _MARK, _BLANK = (
    np.array([chr(b) in of for b in range(256)]) for of in ("#*$%&|<>", "|", "!", " \t\n\v\f\r"))
_UPPER, _LETTER = (np.array([b < 128 and test(chr(b)) for b in range(256)]) for test in (str.isupper, str.isalpha))
_SHAPE = np.array([b if b < 128 and not chr(b).isalnum() else 48 if b < 58 else 65 if b < 91 else 97
                   for b in range(256)], np.uint64)


class Scorer(NamedTuple):
    accuracy: dict[str, tuple[float, float]]  # share of right votes of each heuristic on bad and on good texts
    weights: np.ndarray         # by shape
    shift: float


def votes(column: pa.Array) -> np.ndarray:
    """Votes of each heuristic on each text (rows x heuristics): 1 good, -1 bad, 0 none."""
    data, offsets = tx.utf8(column)
    found = tx.words(column, lower=False)
    words = np.diff(found.bounds)
    count = lambda table: tx.per_row(table[data].astype(np.int64), offsets)
    per_word = np.maximum(words, 1)

    def repeated(distance: int) -> np.ndarray:
        equal = (found.hash[distance:] == found.hash[:-distance]) & (found.row[distance:] == found.row[:-distance])
        return np.bincount(found.row[distance:][equal], minlength=len(words)) / per_word

    shares = {
        "symbols": count(_SYMBOL) / per_word,
        "separators": count(_BAR) / per_word,
        "capitals": count(_UPPER) / np.maximum(count(_LETTER), 1),
        "exclamations": count(_MARK) / per_word,
        "repetition": repeated(1),
        "echoes": repeated(2),
        "short_words": tx.per_row((found.end - found.start <= 3).astype(np.int64), found.bounds) / per_word,
        "letters": count(tx.ALPHANUMERIC) / np.maximum(count(~_BLANK), 1),
    }
    out = np.zeros((len(column), len(LABELLERS)), np.int64)
    for k, (name, (bad, good)) in enumerate(LABELLERS.items()):
        sign = 1 if bad > good else -1
        out[:, k] = np.where(sign * shares[name] >= sign * bad, -1, np.where(sign * shares[name] <= sign * good, 1, 0))
    few = list(LABELLERS).index("short_words")
    out[words < 20, few] = 0  # too few words to tell
    out[words == 0] = -1
    return out


def _pattern(cast: np.ndarray) -> np.ndarray:
    return (cast + 1) @ (3 ** np.arange(cast.shape[1]))


def expectation_maximisation(cast: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How each heuristic votes on good and on bad texts, and the probability that each vote pattern is good.

    The first result is (class, heuristic, vote) with classes bad, good and votes
    bad, none, good.  A kind of bad text trips few heuristics while the others
    find it good, so each has its own accuracy in either class.
    """
    is_vote = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    posterior = np.where((cast == -1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - posterior), counts * posterior])
        # A weak prior keeps shares off 0, where a single vote would decide all.
        votes_of = np.einsum("cp,pjv->cjv", weight, is_vote) + 0.5
        votes_of /= votes_of.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        odds = np.log(prior)[:, None] + np.einsum("cjv,pjv->cp", np.log(votes_of), is_vote)
        posterior = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return votes_of, posterior


def _shapes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shape of each three bytes that lie within one text, and the bounds of each text's."""
    data, offsets = tx.utf8(column)
    shape = _SHAPE[data]
    n = max(0, len(data) - 2)
    joined = (shape[:n] << np.uint64(16)) | (shape[1:n + 1] << np.uint64(8)) | shape[2:n + 2]
    hashed = ((joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(55)).astype(np.int64)
    bounds = np.minimum(offsets, n)
    for back in (1, 2):  # shapes that would reach into the next text
        across = offsets[1:-1] - back
        hashed[across[(across >= 0) & (across < n)]] = 0
    return hashed, bounds


def _train(posterior: np.ndarray):
    """Ridge logistic regression of the posteriors on shape frequencies, in one task over the bounded sample."""

    def work(batches):
        x, y = [], []
        for _, column in tx.text_blocks(batches, 0):
            hashed, bounds = _shapes(column)
            row = np.repeat(np.arange(len(column)), np.diff(bounds))
            counts = np.bincount(row * SHAPES + hashed, minlength=len(column) * SHAPES).reshape(-1, SHAPES)
            x.append((counts / np.maximum(np.diff(bounds), 1)[:, None]).astype(np.float32))
            y.append(posterior[_pattern(votes(column))])
        if not x:
            return
        x, y = np.concatenate(x), np.concatenate(y)
        x = np.concatenate((x, np.ones((len(x), 1), np.float32)), axis=1)
        weights, ridge = np.zeros(SHAPES + 1), np.diag(np.r_[np.full(SHAPES, 1e-3), 1e-6])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = np.maximum(p * (1 - p), 1e-3).astype(np.float32)
            step = np.linalg.solve((x * curve[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
            weights += step * min(1.0, 20 / max(np.abs(x @ step).max(), 1e-9))
        yield pa.RecordBatch.from_arrays([pa.array(weights)], ["weight"])

    return work


def fit(documents: DataFrame) -> Scorer:
    """Learn from the texts of ``documents`` alone.

    Every text counts in the vote patterns; the scorer is trained on up to
    TRAINING_ROWS of them, chosen by a hash of the text.
    """

    def patterns(batches):
        for _, column in tx.text_blocks(batches, 0):
            keys, counts = np.unique(_pattern(votes(column)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pattern", "n"])

    texts = documents.where("text is not null").select("text")
    seen = (texts.mapInArrow(patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
            .orderBy("pattern").toPandas())
    if not len(seen):
        return Scorer({}, np.zeros(SHAPES), 0.0)
    every = np.arange(3 ** len(LABELLERS))
    cast = every[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    counts = np.zeros(len(every))
    counts[seen["pattern"]] = seen["n"]
    votes_of, posterior = expectation_maximisation(cast, counts)
    accuracy = {name: (float(votes_of[0, k, 0]), float(votes_of[1, k, 2])) for k, name in enumerate(LABELLERS)}
    share = min(1.0, 0.95 * TRAINING_ROWS / counts.sum())
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(TRAINING_ROWS)
    weights = sample.coalesce(1).mapInArrow(_train(posterior), "weight double").toPandas()["weight"].to_numpy()
    if not len(weights):
        return Scorer(accuracy, np.zeros(SHAPES), 0.0)
    return Scorer(accuracy, weights[:-1], float(weights[-1]))


def quality(scorer: Scorer, text: Column) -> Column:
    """Probability, 0 to 1, that a text is good; 0 for one that is null or has no word."""
    shared = SparkSession.active().sparkContext.broadcast(scorer)

    def work(column: pa.Array) -> np.ndarray:
        s = shared.value
        hashed, bounds = _shapes(column)
        linear = tx.per_row(s.weights[hashed], bounds) / np.maximum(np.diff(bounds), 1) + s.shift
        worded = np.diff(tx.words(column, lower=False).bounds) > 0
        return np.where(worded, 1 / (1 + np.exp(-np.clip(linear, -30, 30))), 0.0)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return tx.by_block(column, work, pa.float64())

    return scored(text)


def judge_documents(documents: DataFrame) -> DataFrame:
    """doc_id, score and kept (a score of at least 0.5) of every document."""
    return (documents.select("doc_id", quality(fit(documents), F.col("text")).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
