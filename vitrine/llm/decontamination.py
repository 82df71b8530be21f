"""Find passages of benchmark items in documents, edited copies included.

The CGK random walk reads a text letter by letter; at each step a random bit of the
current letter says whether to move on.  Two texts that differ by few edits fall
into step again, so their walks agree in most places: edit distance has become
Hamming distance.  Locality-sensitive hashing then compares a few sampled steps,
in ``TABLES`` repetitions.  Letters are the bytes of words, so spaces and
punctuation play no part.

Walks start at every word of items and documents.  Where two of them meet, a window
of the document as long as a piece of the item (``PIECE`` letters) is compared with
that piece.  This drops chance meetings cheaply: a copy within the limit has at
least one piece within it.  The exact edit distance of the whole item decides.

Items are the fixed side of the search.  Blocks of ``BLOCK_BYTES`` of their text go
to all tasks, and documents are read once for each block but never shuffled.

Share of made-up copies within the limit that are found, by words with a typo and for
random edits of every fifth character, which is the limit itself:

====== ===== ==== ==== ==== =============
words  exact 10 % 30 % 50 % every fifth
====== ===== ==== ==== ==== =============
5      1.00  1.00 1.00 0.98 0.86
8      1.00  1.00 1.00 1.00 0.97
16     1.00  1.00 1.00 1.00 0.95
38     1.00  1.00 1.00 1.00 1.00
====== ===== ==== ==== ==== =============
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text as tx

SIMILARITY = 0.8
#: Letters of an item that are compared at once, one bit of a machine word each.
PIECE = 64
#: Share of a piece's letters that may be edited; unrelated text differs in about half.
PIECE_EDITS = 0.3
#: Steps of a walk; items of up to PIECE letters are known by the first SHORT_STEPS alone.
STEPS, SHORT_STEPS = 24, 16
TABLES = 6
#: Items of fewer letters say nothing: ordinary text repeats them by chance.
LEAST_LETTERS = SHORT_STEPS
BLOCK_BYTES = 2 << 20
_FLAGS = 1 << 22

_RANDOM = np.random.default_rng(11)
_MOVES = _RANDOM.integers(0, 2, (STEPS, 256), dtype=np.int64)
_VALUES = _RANDOM.integers(0, 1 << 63, (STEPS, 256), dtype=np.uint64)
#: Half of the steps, drawn anew for each repetition, from the short part and from the rest.
_SAMPLED = [{*_RANDOM.permutation(SHORT_STEPS)[:SHORT_STEPS // 2].tolist(),
             *(SHORT_STEPS + _RANDOM.permutation(STEPS - SHORT_STEPS)[:(STEPS - SHORT_STEPS) // 2]).tolist()} for _ in range(TABLES)]


class Letters(NamedTuple):
    letter: np.ndarray  # bytes of all words of a block of texts, lower-cased
    byte: np.ndarray    # place of each in the block's data
    start: np.ndarray   # first letter of each word; each sign of scripts without spaces counts as a word
    bounds: np.ndarray  # letters of row i are bounds[i]:bounds[i + 1]


def letters(column: pa.Array) -> tuple[Letters, np.ndarray, np.ndarray]:
    """The letters of lower-cased texts, with the texts' bytes and the offset of each row in them."""
    data, offsets = tx.utf8(column)
    inside = tx.ALPHANUMERIC[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    first[edge] = inside[edge]
    first |= data >= 0xE3
    byte = np.flatnonzero(inside)
    return Letters(data[byte], byte, np.flatnonzero(first[byte]), np.searchsorted(byte, offsets)), data, offsets


def signatures(letter: np.ndarray, start: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Signatures (tables x walks) and last letters of the walks from the given letters: of their short part, and whole."""
    letter = np.concatenate((letter, np.zeros(STEPS, np.uint8)))
    at = last = start
    signed = np.repeat(np.arange(1, TABLES + 1, dtype=np.uint64)[:, None], len(start), axis=1)
    for step in range(STEPS):
        if step == SHORT_STEPS:
            short = tx.mix(signed), last
        last = at
        now = letter[at]
        value = _VALUES[step][now]
        for table, sampled in enumerate(_SAMPLED):
            if step in sampled:
                signed[table] += value
        at = at + _MOVES[step][now]
    return short, (tx.mix(signed + np.uint64(TABLES)), last)


class Items(NamedTuple):
    """A block of benchmark items, prepared for the search."""

    ids: list
    plain: list[str]
    size: np.ndarray     # letters of each item
    item: np.ndarray     # of each piece: its item, first letter, number of letters and places of each letter
    first: np.ndarray
    length: np.ndarray
    places: np.ndarray
    short: bool          # whether any item is known by the short part of its walks
    flags: np.ndarray    # which low bits of signatures occur
    signature: np.ndarray  # sorted, with the piece and the walk's distance from its start
    piece: np.ndarray
    offset: np.ndarray


def plain(text: str) -> str:
    return re.sub(r"\s+", " ", text.lower()).strip()


def prepare(ids: list, texts: pa.Array) -> Items:
    """Cut items into pieces and sign the walk from each of their words."""
    found, _, _ = letters(pc.utf8_lower(texts))
    size = np.diff(found.bounds)
    pieces = np.where(size >= LEAST_LETTERS, -(-size // PIECE), 0)
    item = np.repeat(np.arange(len(ids)), pieces)
    before = np.cumsum(pieces) - pieces
    # The last piece of a long item ends with it, and so overlaps the one before.
    first = np.minimum((np.arange(len(item)) - before[item]) * PIECE, np.maximum(size[item] - PIECE, 0))
    length = np.minimum(size[item], PIECE)
    places = np.zeros((len(item), 128), np.uint64)
    for bit in range(PIECE):
        use = np.flatnonzero(length > bit)
        places[use, found.letter[found.bounds[item[use]] + first[use] + bit] & 127] |= np.uint64(1 << bit)
    row = np.searchsorted(found.bounds, found.start, side="right") - 1
    start, row = found.start[pieces[row] > 0], row[pieces[row] > 0]
    inner = start - found.bounds[row]
    piece = before[row] + inner // PIECE
    brief = size[row] <= PIECE
    short, whole = signatures(found.letter, start)
    inside = np.where(brief, short[1], whole[1]) < found.bounds[row + 1]
    signature = np.where(brief, short[0], whole[0])[:, inside].ravel()
    order = np.argsort(signature)
    flags = np.zeros(_FLAGS, bool)
    flags[signature & np.uint64(_FLAGS - 1)] = True
    return Items(ids, [plain(t) for t in texts.to_pylist()], size, item, first, length, places, bool(brief.any()), flags, signature[order],
                 np.tile(piece[inside], TABLES)[order], np.tile((inner - first[piece] if len(piece) else inner)[inside], TABLES)[order])


def _meetings(items: Items, found: Letters) -> tuple[np.ndarray, np.ndarray]:
    """(piece, letter of the documents at which it would start) of all walks that meet, near ones merged."""
    keys = []
    for signed, _ in signatures(found.letter, found.start)[0 if items.short else 1:]:
        for table in signed:
            walk = np.flatnonzero(items.flags[table & np.uint64(_FLAGS - 1)])
            low = np.searchsorted(items.signature, table[walk])
            n = np.searchsorted(items.signature, table[walk], side="right") - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = np.repeat(found.start[walk], n) - items.offset[entry] + PIECE
            keys.append(np.unique((items.piece[entry] << 32) | (start >> 3)))
    keys = np.unique(np.concatenate(keys))
    return keys >> 32, ((keys & 0xFFFFFFFF) << 3) - PIECE


def piece_edits(items: Items, piece: np.ndarray, letter: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each piece into a part of the letters around its start (Myers' bit-parallel method)."""
    slack = int(PIECE * PIECE_EDITS)
    one, last = np.uint64(1), np.uint64(1) << (items.length[piece] - 1).astype(np.uint64)
    plus, minus = np.full(len(piece), 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(piece), np.uint64)
    edits = items.length[piece].astype(np.int64)
    fewest, row, places = edits.copy(), piece * 128, items.places.ravel()
    for step in range(-slack, PIECE + 8 + slack):
        match = places[row + (letter.take(start + step, mode="clip") & 127)]
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(across | plus), plus & across
        edits += (up & last) != 0
        edits -= (down & last) != 0
        np.minimum(fewest, edits, out=fewest)
        up, down = up << one, down << one
        match |= minus
        plus, minus = down | ~(match | up), up & match
    return fewest


def edits_within(item: str, window: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``window``, for texts of any length."""
    places: dict[str, int] = {}
    for k, char in enumerate(item):
        places[char] = places.get(char, 0) | (1 << k)
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits = full, 0, len(item)
    fewest = edits
    for char in window:
        match = places.get(char, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(across | plus) & full, plus & across
        edits += (1 if up & last else 0) - (1 if down & last else 0)
        fewest = min(fewest, edits)
        up, down = (up << 1) & full, (down << 1) & full
        match |= minus
        plus, minus = down | ~(match | up) & full, up & match
    return fewest


def _leaks(items: Items, column: pa.Array) -> dict[tuple[int, int], float]:
    """Similarity of every (row, item) within the limit."""
    found, data, offsets = letters(pc.utf8_lower(column))
    if not len(found.start) or not len(items.signature):
        return {}
    piece, start = _meetings(items, found)
    near = [piece_edits(items, piece[k:k + 8192], found.letter, start[k:k + 8192]) for k in range(0, len(piece), 8192)]
    near = np.flatnonzero(np.concatenate(near) <= PIECE_EDITS * items.length[piece]) if near else []
    leaks: dict[tuple[int, int], float] = {}
    seen: dict[tuple[int, str], float] = {}
    tried: set[tuple[int, int, int]] = set()
    for k in near:
        item = int(items.item[piece[k]])
        text, size = items.plain[item], int(items.size[item])
        slack = int(len(text.encode()) * (1 - SIMILARITY)) + 16
        begin = int(start[k]) - int(items.first[piece[k]])  # where the item would
        row = int(np.searchsorted(found.bounds, min(max(int(start[k]) + PIECE // 4, 0), len(found.letter) - 1), side="right")) - 1
        if leaks.get((row, item)) == 1 or (row, item, begin >> 4) in tried:
            continue
        tried.add((row, item, begin >> 4))
        low, high = max(begin - slack, found.bounds[row]), min(begin + size + slack, found.bounds[row + 1]) - 1
        if high < low:
            continue
        # From the first letter's byte to the end of the last one's word and sentence.
        window = plain(data[found.byte[low]:min(found.byte[high] + 4, offsets[row + 1])].tobytes().decode(errors="ignore"))
        if (item, window) not in seen:
            seen[item, window] = 1.0 if text in window else 1 - edits_within(text, window) / len(text)
        if seen[item, window] >= SIMILARITY:
            leaks[row, item] = max(seen[item, window], leaks.get((row, item), 0.0))
    return leaks


def _search(known):
    """Rows (doc_id, item_id, similarity) of (doc_id, text) batches."""

    def work(batches):
        for batch, column in tx.text_blocks(batches, 1):
            leaks = _leaks(known.value, column)
            if leaks:
                rows, items = zip(*leaks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([known.value.ids[k] for k in items], pa.int64()),
                     pa.array(leaks.values(), pa.float64())], ["doc_id", "item_id", "similarity"])

    return work


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and similarity of every item found in a document.

    ``benchmark`` has item_id and text.  Case, punctuation between words and the kind
    of white space do not hide a copy.  Null texts match nothing, nor do items of fewer
    than ``LEAST_LETTERS`` letters.  Documents that share an id share their findings, of
    which the most similar counts; the same holds for items.
    """
    spark = documents.sparkSession
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        known = spark.sparkContext.broadcast(prepare(block["item_id"].to_pylist(), pa.array(block["text"].to_pylist(), pa.string())))
        part = texts.mapInArrow(_search(known), "doc_id long, item_id long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
