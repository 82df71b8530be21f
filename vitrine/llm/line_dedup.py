"""Remove lines that repeat an earlier line, word for word or nearly.

An exact set-similarity join on the sets of words of all lines: two lines match
from a Jaccard similarity of ``SIMILARITY``.  Words are ordered from rare to
frequent; matching sets then share one of their first words (prefix filter), have
like sizes (length filter) and leave enough words behind the shared one
(positional filter).  Lines with equal sets are one entry of the join, and a word
that occurs once in the corpus can't be shared, so most lines never enter it.
Frequent words would bring very many unlike lines together.  Where the first shared
word is frequent, lines therefore only meet if they share the next one as well.

Word frequencies are kept in a table of fixed size.  Words that fall on the same
place count as equally frequent, which changes the order but no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from vitrine.llm import text as tx
from vitrine.llm.bloom import PRUNING_BITS, build, contains
from vitrine.llm.storage import stored

#: Jaccard similarity as a fraction, so that limits are exact.
ALIKE, OF = 4, 5
SIMILARITY = ALIKE / OF
#: Places in the table of word frequencies.
PLACES = 1 << 24
#: Doublings from which a word is frequent: 1,024 lines.
FREQUENT = 10
#: Words of a line, at most, whose frequent words are paired; pairs grow with the square of this.
PAIRED = 250
PROBES = 2
_ID_BITS = 40  # of a word's hash


def _sorted_in_lines(line: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """``values`` of so many bits in order within their line; ``line`` ascends.

    Line and value are sorted as one number.  A text with more lines than the
    other bits can tell apart is sorted in runs of lines.
    """
    if not len(line):
        return values
    lines = 1 << (64 - bits)
    packed = ((line.astype(np.uint64) & np.uint64(lines - 1)) << np.uint64(bits)) | values
    for run in np.split(packed, np.searchsorted(line, np.arange(lines, int(line[-1]) + 1, lines))):
        run.sort()
    return packed & np.uint64((1 << bits) - 1)


def _line_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line: (text, line within it) per line and (line, word id) per word."""
    column = pc.utf8_lower(column)
    data, offsets = tx.utf8(column)
    found, breaks = tx.words(column, lower=False), np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, found.start)  # line breaks before each word
    line = before + found.row  # each text starts a line of its own
    word = _sorted_in_lines(line, found.hash >> np.uint64(64 - _ID_BITS), _ID_BITS)
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
    line, word = line[new], word[new]
    starts = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(column))  # first line of each text
    used = np.unique(line)
    row = np.searchsorted(starts, used, side="right") - 1
    return row, used - starts[row], np.searchsorted(used, line), word


def _place(word: np.ndarray) -> np.ndarray:
    return (word & np.uint64(PLACES - 1)).astype(np.int64)


def _count_words(batches):
    """Rows (place, n): in how many lines of a task the words of a place occur, up to 65,535."""
    counts = np.zeros(PLACES, np.uint16)
    for _, column in tx.text_blocks(batches, 0):
        places, n = np.unique(_place(_line_words(column)[3]), return_counts=True)
        counts[places] = np.minimum(counts[places] + n, 65_535)
    places = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(counts[places].astype(np.int32))], ["place", "n"])


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """Rank of frequency of each place: 0 for a single line, then by doublings."""
    counts = (texts.mapInArrow(_count_words, "place int, n int").groupBy("place").agg(F.sum("n").alias("n"))
              .where("n > 1").select("place", F.floor(F.log2("n")).cast("byte").alias("rank")).toArrow())
    ranks = np.zeros(PLACES, np.uint8)
    ranks[counts["place"].to_numpy()] = counts["rank"].to_numpy()
    return ranks


def _entries(word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each line's set of words, whatever their order."""
    return tx.mix(tx.per_row(tx.mix(word), bounds) + np.diff(bounds).astype(np.uint64))


def _first_keys(word: np.ndarray, rank: np.ndarray, line: np.ndarray, place: np.ndarray, size: np.ndarray):
    """Words, or pairs of words, by which lines meet: position of the (first) word, key, and the words before each.

    Matching sets share their first common word within their prefixes, and their second
    one within prefixes a word longer.  So a pair can stand for a frequent word.  Lines
    of over PAIRED words keep single words, and so do those short enough to match them.
    """
    prefix = size - -(-size * ALIKE // OF) + 1
    # Different sets of fewer than four words never match.
    first = np.flatnonzero((place < prefix[line]) & (rank > 0) & (size[line] >= ALIKE))
    frequent, words = rank[first] >= FREQUENT, size[line[first]]
    alone = first[~frequent | (words * OF > PAIRED * ALIKE)]
    # Hashes of the words before; 0 where there is none.
    hashes = (tx.mix(word) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    before = np.where(place > 0, np.concatenate((hashes[-1:], hashes[:-1])), np.uint32(0))
    at, keys, between = [alone], [word[alone]], [np.zeros(len(alone), np.uint32)]
    first, step = first[frequent & (words <= PAIRED)], 1
    while len(first := first[place[first] + step <= prefix[line[first]]]):
        at.append(first)
        keys.append(tx.mix(tx.mix(word[first]) + word[first + step]))
        between.append(before[first + step] if step > 1 else np.zeros(len(first), np.uint32))
        step += 1
    at, keys, between = map(np.concatenate, (at, keys, between))
    order = np.argsort(at, kind="stable")
    return at[order], keys[order], before[at[order]], between[order]


def _describe_lines(frequencies):
    """Rows of lines from (doc_id, row, text) batches; see ``describe_lines``."""

    def work(batches):
        for batch, column in tx.text_blocks(batches, 2):
            row, number, line, word = _line_words(column)
            if not len(row):
                continue
            rank = frequencies.value[_place(word)].astype(np.uint64)
            packed = _sorted_in_lines(line, (rank << np.uint64(_ID_BITS)) | word, _ID_BITS + 6)  # by rank, then id
            word = packed & np.uint64((1 << _ID_BITS) - 1)
            bounds = np.searchsorted(line, np.arange(len(row) + 1))
            size = np.diff(bounds)
            bit = np.uint64(1) << (tx.mix(word) & np.uint64(63))
            parity = np.bitwise_xor.reduceat(bit, bounds[:-1])
            place = np.arange(len(word)) - bounds[line]
            chosen, keys, *before = _first_keys(word, packed >> np.uint64(_ID_BITS), line, place, size)
            ends = np.searchsorted(chosen, bounds).astype(np.int32)
            firsts = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(place[chosen].astype(np.int32)),
                 *(pa.array(hashes.view(np.int32)) for hashes in before)], ["key", "place", "before", "between"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(number.astype(np.int32)),
                 pa.array(_entries(word, bounds).view(np.int64)), pa.array(size.astype(np.int32)), pa.array(parity.view(np.int64)), firsts],
                ["doc_id", "row", "line", "entry", "size", "parity", "firsts"])

    return work


def _entry_words(known):
    """Rows (entry, words) of (text) batches, for lines whose entry may be in the filter ``known``."""

    def work(batches):
        for _, column in tx.text_blocks(batches, 0):
            row, _, line, word = _line_words(column)
            bounds = np.searchsorted(line, np.arange(len(row) + 1))
            entry = _entries(word, bounds).view(np.int64)
            chosen = np.flatnonzero(contains(known.value, entry, PROBES))
            data = np.ascontiguousarray(word.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_ID_BITS // 8])
            words = pa.array([data[bounds[k]:bounds[k + 1]].tobytes() for k in chosen], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(entry[chosen]), words], ["entry", "words"])

    return work


@F.arrow_udf(BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sets of words have a Jaccard similarity of at least SIMILARITY."""
    sizes, marked = [], []
    for column in (a, b):
        data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _ID_BITS // 8)
        words = np.zeros((len(data), 8), np.uint8)
        words[:, :_ID_BITS // 8] = data
        sizes.append(pc.binary_length(column).to_numpy(zero_copy_only=False) // (_ID_BITS // 8))
        row = np.repeat(np.arange(len(column), dtype=np.uint64), sizes[-1])
        marked.append((row << np.uint64(_ID_BITS)) | words.view("<u8").ravel())
    marked = np.concatenate(marked)
    marked.sort()
    twice = marked[1:][marked[1:] == marked[:-1]] >> np.uint64(_ID_BITS)
    shared = np.bincount(twice.astype(np.int64), minlength=len(a))
    return pa.array(shared * (ALIKE + OF) >= (sizes[0] + sizes[1]) * ALIKE)


def describe_lines(documents: DataFrame) -> DataFrame:
    """A row per line that has a word.

    ``row`` names the document (a hash of id and text), ``entry`` the set of
    words; ``firsts`` are those of its first words, or pairs of them, that other lines may have,
    ``parity`` a 64-bit digest in which sets of few differences differ in few bits.
    """
    rows = documents.where("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    frequencies = documents.sparkSession.sparkContext.broadcast(word_frequencies(rows.select("text")))
    return stored(rows.mapInArrow(_describe_lines(frequencies), (
        "doc_id long, row long, line int, entry long, size int, parity long, "
        "firsts array<struct<key: long, place: int, before: int, between: int>>")), "lines")


def matching_entries(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of different word sets with a Jaccard similarity of at least SIMILARITY."""
    # Both sides of the join, and the step that drops copies, share one shuffle by key.
    keys = (lines.select("entry", "size", "parity", F.explode("firsts").alias("first"))
            .select("entry", "size", "parity", "first.*").repartition("key").distinct())
    a, b = keys.alias("a"), keys.alias("b")
    # The sets share at least ALIKE / (ALIKE + OF) of their sizes' sum, and so differ in the rest at most.
    both = F.col("a.size") + F.col("b.size")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    # Lines meet by their first common words only; after an equal word they have met before.
    first = [(F.col(f"a.{name}") == 0) | (F.col(f"a.{name}") != F.col(f"b.{name}")) for name in ("before", "between")]
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.entry") < F.col("b.entry"))
                    & (F.col("a.size") * OF >= F.col("b.size") * ALIKE) & (F.col("b.size") * OF >= F.col("a.size") * ALIKE)
                    & (left * (ALIKE + OF) >= both * ALIKE) & first[0] & first[1]
                    & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) * (ALIKE + OF) <= both * (OF - ALIKE)))
             .select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b")).distinct())
    pairs = stored(pairs, "candidates")
    known = documents.sparkSession.sparkContext.broadcast(
        build(pairs.select(F.explode(F.array("a", "b"))), PRUNING_BITS, PROBES))
    words = (documents.where("text is not null").select("text").mapInArrow(_entry_words(known), "entry long, words binary")
             .dropDuplicates(["entry"]))
    words = stored(words, "words")
    side = lambda name: words.select(F.col("entry").alias(name), F.col("words").alias(f"words_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_alike("words_a", "words_b")).select("a", "b")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines with a match: row, line, class_id, links and removed.

    ``class_id`` names the line's set of words, ``links`` counts the different
    sets that match it, and ``removed`` tells whether a matching line comes earlier,
    in the order of doc_id and line.
    """
    lines = describe_lines(documents)
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    entries = stored(lines.groupBy("entry").agg(F.min(at).alias("first"), F.max(at).alias("last")), "entries")
    pairs = stored(matching_entries(documents, lines), "matches")
    linked = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = (linked.join(entries, F.col("b") == F.col("entry"))
              .groupBy("a").agg(F.min("first").alias("other"), F.count("*").alias("links")))
    matched = stored(entries.join(others, F.col("entry") == F.col("a"), "left")
                     .where("links is not null or first <> last")
                     .select("entry", F.least("first", "other").alias("earliest"), F.coalesce("links", F.lit(0)).alias("links")), "matched")
    return (lines.select("doc_id", "row", "line", "entry").join(matched, "entry")
            .select("row", "line", F.col("entry").alias("class_id"), "links", (at > F.col("earliest")).alias("removed")))


@F.arrow_udf(StringType())
def _without(text: pa.Array, removed: pa.Array) -> pa.Array:
    done = [pa.array([], pa.string())]
    for first, part in tx.blocks(text):  # only one block's texts are Python objects at a time
        out = []
        for value, lines in zip(part.to_pylist(), removed.slice(first, len(part)).to_pylist()):
            if lines and value is not None:
                gone = set(lines)
                value = "\n".join(line for k, line in enumerate(value.split("\n")) if k not in gone)
            out.append(value)
        done.append(pa.array(out, pa.string()))
    return pa.concat_arrays(done)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the later ones of matching lines, and a column ``matches``.

    ``matches`` lists (line, class_id, links, removed) of the lines that have a
    match; it replaces a column of that name.  Null texts and lines without a word
    stay as they are.  Rows equal in id and text count as one document and keep
    the same lines.
    """
    matches = (repeated_lines(documents).groupBy("row")
               .agg(F.sort_array(F.collect_set(F.struct("line", "class_id", "links", "removed"))).alias("matches")))
    kept = documents.drop("matches").withColumn("_row", F.xxhash64("doc_id", "text"))
    gone = F.transform(F.filter("matches", lambda m: m["removed"]), lambda m: m["line"])
    return (kept.join(matches.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
            .withColumn("text", F.when(F.size(gone) > 0, _without("text", gone)).otherwise(F.col("text"))))
