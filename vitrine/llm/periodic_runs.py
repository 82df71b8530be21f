"""Runs of words that repeat with a fixed period, found by block convolution.

A run is a stretch whose words equal those ``period`` places on, at least four
periods and six words long, that no neighbouring word extends.  Texts caught in a
loop ("thank you thank you thank you ...") or tables of one repeated line show as
such runs.

For blocks of 1, 4, 16, ... words, a convolution compares each aligned block with
every place in the window that follows it: the sum of squared differences of word
numbers is zero exactly where the block occurs again.  The convolution is a
number-theoretic transform modulo primes whose product exceeds every possible sum,
so no rounding can hide or invent an occurrence.  As a run is four periods long, a
block of L words lies inside it for every period from 2L/3 on and returns within 3L
words up to a period of 3L, where the next size takes over.  Neighbouring blocks
that return at the same distance seed a run; comparing fewer than L words on
either side gives its ends.

Texts are worked on whole, in blocks of rows inside each task, and nothing is
shuffled.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text as tx

PERIODS, LEAST_WORDS = 4, 6
#: Words in the largest block; longer periods are sought in further windows behind it.
LARGEST_BLOCK = 1 << 14
#: Primes with roots of unity of every order up to 2**18.  64 products of two residues stay exact in a double.
PRIMES = (11272193, 10223617, 8650753)
_GENERATORS = {11272193: 3, 10223617: 5, 8650753: 10}
_DIRECT = 64
#: Words whose blocks are transformed at once, so that their numbers stay in the processor's cache.
CHUNK = 1 << 13
#: Bytes of words: all but blank, tab and the line breaks.
NOT_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

RUNS = "array<struct<start: long, length: long, period: long>>"


def _reduce(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues of exact doubles, between -1 and ``prime`` + 1."""
    return x - np.floor(x * (1.0 / prime)) * prime


@cache
def _powers(root: int, rows: int, columns: int, prime: int) -> np.ndarray:
    """root ** (row * column) modulo the prime."""
    order = [1]
    while (following := order[-1] * root % prime) != 1:
        order.append(following)
    return np.array(order, float)[np.outer(np.arange(rows), np.arange(columns)) % len(order)]


def _transform(x: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Number-theoretic transform of every row; ``root`` has the order of the row length."""
    n = x.shape[1]
    if n <= _DIRECT:
        return _reduce(x @ _powers(root, n, n, prime), prime)
    inner = n // _DIRECT
    # Columns first, a factor for each place, then rows, as for any composite length.
    columns = x.reshape(-1, _DIRECT, inner).transpose(0, 2, 1).reshape(-1, _DIRECT)
    columns = _reduce(columns @ _powers(pow(root, inner, prime), _DIRECT, _DIRECT, prime), prime).reshape(-1, inner, _DIRECT)
    columns = _reduce(columns * _powers(root, inner, _DIRECT, prime), prime)
    rows = _transform(columns.transpose(0, 2, 1).reshape(-1, inner), pow(root, _DIRECT, prime), prime)
    return rows.reshape(-1, _DIRECT, inner).transpose(0, 2, 1).reshape(-1, n)


def _numbers(found: tx.Words) -> np.ndarray:
    """Numbers from 0 for the different words of each text; small ones keep the sums small."""
    order = np.lexsort((found.hash, found.row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(found.hash[order]) != 0) | (np.diff(found.row[order]) != 0)
    rank = np.cumsum(new) - 1
    ids = np.empty(len(order), np.int64)
    ids[order] = rank - rank[found.bounds[found.row]]
    return ids


def _returns(ids: np.ndarray, starts: np.ndarray, width: int, lags: range, largest: int) -> np.ndarray:
    """Whether the block at each start occurs again at each of ``lags`` (up to 3 * width + 1 of them)."""
    size = 4 * width
    view = np.lib.stride_tricks.sliding_window_view
    same, bound, product = None, width * (largest + 1) ** 2, 1
    for prime in PRIMES:
        root = pow(_GENERATORS[prime], (prime - 1) // size, prime)
        back, share = pow(root, -1, prime), pow(size, -1, prime)
        values = (ids[starts[0]:starts[-1] + lags.stop + size] % prime).astype(float)
        at = starts - starts[0]
        blocks = np.zeros((len(at), size))
        blocks[:, :width] = view(values, width)[at]
        spectrum = _transform(view(values, size)[at + lags.start], root, prime)
        spectrum *= _transform(blocks, back, prime)
        # Minus twice the products, plus the squares on both sides, is the sum of squared differences.
        products = _transform(_reduce(spectrum, prime), back, prime)[:, :len(lags)]
        squares = np.concatenate(([0.0], np.cumsum(_reduce(values * values, prime))))
        squares = _reduce(squares[width:] - squares[:-width], prime)
        differences = products * float(prime - 2 * share % prime)
        differences += view(squares, len(lags))[at + lags.start]
        differences += squares[at][:, None]
        differences = _reduce(differences, prime)
        zero = (differences == 0) | (differences == prime)
        same = zero if same is None else same & zero
        product *= prime
        if product > bound or not same.any():
            return same
    return same


def _reach(ids: np.ndarray, at: np.ndarray, lag: np.ndarray, width: int, step: int) -> np.ndarray:
    """Words, under ``width``, that go on from ``at`` in direction ``step`` and equal those ``lag`` further."""
    reached = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    for k in range(width - 1):
        place = at[going] + step * k
        inside = place >= 0
        equal = inside & (ids[place * inside] == ids[place * inside + lag[going]])
        going = going[equal]
        if not len(going):
            break
        reached[going] += 1
    return reached


def _scale(ids: np.ndarray, count: int, longest: int, width: int, furthest: int) -> np.ndarray:
    """Rows (start, length, period) of the runs whose blocks of ``width`` words return within ``furthest`` words."""
    least = _least_period(width)
    padded = np.concatenate((ids, np.full(furthest + 8 * width, count, np.int64)))
    every = np.arange(0, len(ids), width)
    many = max(1, CHUNK // width)
    found = [np.zeros((0, 3), np.int64)]
    for shift in range(0, furthest, 3 * width):
        lags = range(max(shift, least), shift + 3 * width + 1)
        hits = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(every), many):
            start, lag = np.nonzero(_returns(padded, every[first:first + many], width, lags, count))
            hits.append(np.stack((lag + lags.start, start + first)))
        lag, block = np.concatenate(hits, axis=1)
        if not len(lag):
            continue
        order = np.lexsort((block, lag))
        lag, block = lag[order], block[order]
        edge = np.flatnonzero(np.concatenate(([True], (np.diff(lag) != 0) | (np.diff(block) != 1), [True])))
        lag, first, last = lag[edge[:-1]], block[edge[:-1]], block[edge[1:] - 1]
        # So many words at least equal those one period on; they hold so many whole blocks.
        equal = np.maximum(LEAST_WORDS, PERIODS * lag) - lag
        enough = last - first + 1 >= np.maximum((equal - width + 1) // width, 1)
        lag, start, end = lag[enough], first[enough] * width, (last[enough] + 1) * width
        start = start - _reach(padded, start - 1, lag, width, -1)
        end = end + _reach(padded, end, lag, width, 1)
        length = end - start + lag
        found.append(np.stack((start, length, lag), axis=1)[length >= np.maximum(LEAST_WORDS, PERIODS * lag)])
    return np.concatenate(found)


def _least_period(width: int) -> int:
    """The shortest period whose runs hold a whole aligned block of ``width`` words."""
    return max(1, -(-(2 * width - 1) // (PERIODS - 1)))


def _runs(ids: np.ndarray, sizes: np.ndarray, count: int, largest_block: int = LARGEST_BLOCK) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``ids``, the numbers of texts of the given sizes.

    Numbers are under ``count``.  Each text ends with one that occurs nowhere else, so no run crosses it.
    """
    found, width, longest = [np.zeros((0, 3), np.int64)], 1, int(sizes.max(initial=0))
    while PERIODS * _least_period(width) <= longest and width <= largest_block:
        place = np.flatnonzero(np.repeat(sizes >= PERIODS * _least_period(width), sizes))
        last = 4 * width > largest_block
        runs = _scale(ids[place], count, longest, width, max(longest // PERIODS, 3 * width) if last else 3 * width)
        runs[:, 0] = place[runs[:, 0]]
        found.append(runs)
        width *= 4
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats with every multiple of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(column: pa.Array, found: tx.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one blank."""
    data, _ = tx.utf8(column)
    data = data.copy()
    word = np.flatnonzero(kept)
    row = found.row[word]
    joined = word[:-1][row[:-1] == row[1:]]  # words that another kept one of their text follows
    change = np.zeros(len(data) + 1, np.int8)
    change[found.start[word]] += 1
    change[found.end[word]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data[found.end[joined]] = 0x20
    inside[found.end[joined]] = True
    sizes = np.bincount(row, found.end[word] - found.start[word], len(column)) + np.bincount(found.row[joined], minlength=len(column))
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _find(largest_block: int):
    def work(batches):
        for batch, column in tx.text_blocks(batches, -1):
            found = tx.words(column, NOT_BLANK, lower=False)
            rows = np.arange(len(column))
            ids = _numbers(found)
            count = int(ids.max(initial=-1)) + 1
            # A number of its own after each text keeps the texts apart.
            apart = np.empty(len(ids) + len(rows), np.int64)
            apart[np.arange(len(ids)) + found.row] = ids
            apart[found.bounds[1:] + rows] = count + rows
            words = np.diff(found.bounds)
            runs = _runs(apart, words + 1, count + len(rows), largest_block)
            row = np.searchsorted(found.bounds[1:] + rows, runs[:, 0])
            start = runs[:, 0] - row
            repeats = np.zeros(len(ids) + 1, np.int64)
            np.add.at(repeats, start + runs[:, 2], 1)
            np.add.at(repeats, start + runs[:, 1], -1)
            kept = np.cumsum(repeats[:-1]) == 0
            spans = pa.StructArray.from_arrays([pa.array(start - found.bounds[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                               ["start", "length", "period"])
            ends = np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(words), pa.ListArray.from_arrays(pa.array(ends), spans), _collapsed(column, found, kept)],
                [*batch.schema.names[:-1], "n_words", "runs", "collapsed"])

    return work


def find_runs(documents: DataFrame, largest_block: int = LARGEST_BLOCK) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every row of ``documents`` (doc_id, text).

    ``runs`` holds start, length and smallest period of each run, in words from 0,
    ordered by start and period.  ``collapsed`` is the text with only the first
    period of every run, its words joined by one blank.  A null or empty text has no
    words and collapses to an empty one.  Repeated rows and null ids are kept as they
    are; other columns are ignored.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_find(largest_block), f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of the runs and the collapsed text of every document.

    Of equally long runs the first counts, then the one of smallest period; without
    runs start, length, period and exponent_milli are null.
    """
    found = find_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
