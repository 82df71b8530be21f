"""Near-duplicate documents by Order MinHash.

A sketch takes, for each of ``SKETCHES`` hash functions, the two smallest of a
text's five-word shingles and keeps them in text order.  Shingles carry the
number of their occurrence, so repeats count.  Two texts with an equal pair are
candidates; an alignment of their words within a band decides.  Unlike plain
MinHash this also sees whether passages come in the same order.

Equal texts are one node from the start.  Up to ``SMALL`` texts with an equal sketch
are all compared with each other.  In a larger group every text is compared with
one leader, so the work grows with the group and not with its square.  The first
``EARLY`` sketches already join most copies.  In groups of the others only texts
of different classes still meet.

Where unlike texts share a long passage, a leader is mostly a stranger.  Texts of
groups that still hold several classes are therefore split further, by single
shingles.  Each meets all texts of other classes that have one of its rarest
shingles, however many there are: outside the passage only its copies have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vitrine.llm import text as tx
from vitrine.llm.bloom import PRUNING_BITS, build, contains
from vitrine.llm.components import connected_components
from vitrine.llm.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
#: At one word in twelve changed, about half of the shingles survive; 24 pairs then miss 1 in 1,000.
SKETCHES = 24
#: Sketches whose groups are compared before the others.
EARLY = 3
#: Texts of a group that are all compared with each other, at most.
SMALL = 8
#: Shingles of a text by which mixed groups are split.
SPLITTERS = 64
#: The rarest of them, by which it meets others however many have them; those of up to SMALL texts always count.
#: If half of the shingles survive in a copy, 1 in 8,000 is missed.
RAREST = 13
PROBES = 2
_SEEDS = tx.mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))


def _labelled_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the shingles in text order; equal ones of a text differ by their occurrence."""
    found = tx.words(column)
    first, hashes = tx.shingles(found, SHINGLE)
    row = found.row[first]
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(row[order], kind="stable")] if (np.diff(hashes[order]) == 0).any() else order
    same = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    if same.any():
        position = np.arange(len(order))
        began = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), position, 0))
        hashes = hashes.copy()
        hashes[order] += tx.mix((position - began).astype(np.uint64))
    return row, hashes


def _sketch(batches):
    """Rows (sketch, node, early) of (node, text) batches."""
    for batch, column in tx.text_blocks(batches, 1):
        row, hashes = _labelled_shingles(column)
        if not len(row):
            continue
        starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        sizes = np.diff(np.append(starts, len(row)))
        node = batch.column(0).take(pa.array(row[starts]))
        for k, seed in enumerate(_SEEDS):
            ranked = (hashes ^ seed) * (seed | np.uint64(1))
            ranked ^= ranked >> np.uint64(31)
            at = []
            for _ in range(2):
                least = np.minimum.reduceat(ranked, starts)
                hit = np.flatnonzero(ranked == np.repeat(least, sizes))
                hit = hit[np.concatenate(([True], np.diff(row[hit]) > 0))]
                at.append(hit)
                ranked[hit] = np.uint64(0xFFFFFFFFFFFFFFFF)
            early, late = np.minimum(*at), np.maximum(*at)
            sketch = tx.mix(tx.mix(hashes[early]) + hashes[late] + np.uint64(k))
            early_one = pa.array(np.full(len(sketch), k < EARLY))
            yield pa.RecordBatch.from_arrays([pa.array(sketch.view(np.int64)), node, early_one], ["sketch", "node", "early"])


def _splitters(batches):
    """Rows (sketch, node, shingles) of (node, text) batches: the SPLITTERS smallest shingles of each text, and how many it has."""
    for batch, column in tx.text_blocks(batches, 1):
        row, hashes = _labelled_shingles(column)
        ranked = tx.mix(hashes)
        order = np.lexsort((ranked, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        chosen = order[place < SPLITTERS]
        row, sizes = row[chosen], np.bincount(row, minlength=len(column))
        yield pa.RecordBatch.from_arrays([pa.array(ranked[chosen].view(np.int64)), batch.column(0).take(pa.array(row)), pa.array(sizes[row])],
                                         ["sketch", "node", "shingles"])


def banded_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of words, in both texts together, that the best alignment within a band matches.

    The band is as wide as texts of similarity ``least`` can need.  One long
    integer holds a row of the alignment, a bit for each word of ``a``.
    """
    if len(a) > len(b):
        a, b = b, a
    n, m = len(a), len(b)
    if not n or 2 * n < least * (n + m):
        return 0.0
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | (1 << k)
    reach = int((1 - least) * (n + m)) + 1
    full, band = (1 << n) - 1, (1 << (2 * reach + 1)) - 1
    row = full
    for k, word in enumerate(b.tolist()):
        place = places.get(word)
        if place:
            match = row & place & (band << (k - reach) if k >= reach else band >> (reach - k))
            row = ((row + match) | (row - match)) & full
    return 2 * (n - row.bit_count()) / (n + m)


def _word_ids(batches):
    """Rows (node, words) of (node, text) batches: 32-bit word hashes as one binary value."""
    for batch, column in tx.text_blocks(batches, 1):
        found = tx.words(column)
        data = (found.hash >> np.uint64(32)).astype(np.uint32).tobytes()
        offsets = pa.py_buffer((found.bounds * 4).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(column), [None, offsets, pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([batch.column(0), words], ["node", "words"])


@F.arrow_udf(BooleanType())
def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    ids = lambda value: np.frombuffer(value.as_buffer(), np.uint32)
    return pa.array([banded_similarity(ids(x), ids(y), SIMILARITY) >= SIMILARITY for x, y in zip(a, b)], pa.bool_())


def _among(nodes: DataFrame, work):
    """``work`` on (node, text) batches, without most texts that are not in the one-column table ``nodes``."""
    known = nodes.sparkSession.sparkContext.broadcast(build(nodes, PRUNING_BITS, PROBES))

    def chosen(batches):
        return work(batch.filter(pa.array(contains(known.value, batch.column(0).to_numpy(), PROBES))) for batch in batches)

    return chosen


def _pair(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")


def _classes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the class of each node, as far as ``links`` tell."""
    return rows.join(connected_components(links), "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component")


def _mixed(rows: DataFrame, *more: Column) -> DataFrame:
    """Groups of (sketch, node, class) rows that hold several classes, with their size n."""
    return (rows.groupBy("sketch").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), *more)
            .where("low < high").drop("low", "high"))


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes: all within small groups, and of a leader with each member of larger ones."""
    member = F.struct("node", "class")
    # Another leader for each sketch of a group.
    groups = stored(_mixed(rows, F.min_by(member, F.xxhash64("node", "sketch")).alias("leader")), "groups")
    members = (rows.join(groups.where(F.col("n") <= SMALL).select("sketch"), "sketch")
               .groupBy("sketch").agg(F.collect_list(member).alias("members")))
    small = (members.select("members", F.posexplode("members").alias("k", "x"))
             .select("x", F.explode(F.slice("members", F.col("k") + 2, F.lit(SMALL))).alias("y"))
             .where("x.class <> y.class").select(*_pair("x.node", "y.node")))
    large = (rows.join(groups.where(F.col("n") > SMALL).select("sketch", "leader"), "sketch")
             .where("class <> leader.class").select(*_pair("leader.node", "node")))
    return small.unionByName(large)


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are alike."""
    pairs = stored(pairs.distinct(), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    words = stored(texts.mapInArrow(_among(nodes, _word_ids), "node long, words binary").dropDuplicates(["node"]), "words")
    return stored(pairs.join(words.select(F.col("node").alias("a"), F.col("words").alias("words_a")), "a")
                  .join(words.select(F.col("node").alias("b"), F.col("words").alias("words_b")), "b")
                  .where(_alike("words_a", "words_b")).select("a", "b"), "links")


def _split(texts: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes among ``nodes`` that share one of the rarest shingles of either.

    Texts that share half of their shingles have a common one in the rarer half of
    both, and similar texts are at most half as long again as each other.
    """
    splitters = texts.mapInArrow(_among(nodes, _splitters), "sketch long, node long, shingles long").distinct()
    splitters = stored(_classes(splitters, links), "splitters")
    groups = (splitters.groupBy("sketch", "class").count().groupBy("sketch")
              .agg(F.sum("count").alias("n"), (F.count("*") > 1).alias("mixed"), F.max_by("class", F.struct("count", "class")).alias("main")))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("n", "sketch"))
    ranked = splitters.join(groups, "sketch").withColumn("rank", rank).where(F.col("mixed") & (2 * (F.col("rank") - 1) <= F.col("shingles")))
    rare = (F.col("n") <= SMALL) | (F.col("rank") <= RAREST)
    ranked = stored(ranked.select("sketch", "node", "class", rare.alias("rare"), (F.col("class") == F.col("main")).alias("main"),
                                  (F.col("shingles") + SHINGLE - 1).alias("words")), "ranked")
    longer = (2 - SIMILARITY) / SIMILARITY + 1e-9

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        near = F.col("b.words").between(F.col("a.words") / longer, F.col("a.words") * longer)
        return (a.alias("a").join(b.alias("b"), (F.col("a.sketch") == F.col("b.sketch")) & (F.col("a.class") != F.col("b.class")) & near)
                .select(*_pair("a.node", "b.node")))

    # Members of a group's largest class never meet each other, so copies cost no work that grows with their square.
    rarest = ranked.where("rare")
    return meet(rarest.where("not main"), ranked).unionByName(meet(rarest.where("main"), ranked.where("not main")))


def near_duplicate_links(texts: DataFrame) -> DataFrame:
    """Verified links (a, b) between different texts of ``texts`` (node, text), enough to connect each class."""
    sketches = stored(texts.mapInArrow(_sketch, "sketch long, node long, early boolean").distinct(), "sketches")
    shared = sketches.groupBy("sketch").count().where("count > 1").select("sketch")
    shared = stored(sketches.join(shared, "sketch"), "shared")
    links = _verified(texts, _candidates(shared.where("early").withColumn("class", F.col("node"))))
    links = links.unionByName(_verified(texts, _candidates(stored(_classes(shared.where("not early"), links), "classes"))))
    rows = stored(_classes(shared, links), "classes")
    left = stored(rows.join(_mixed(rows).where(F.col("n") > SMALL), "sketch", "left_semi").select("node").distinct(), "unled")
    if not left.head(1):
        return links
    return links.unionByName(_verified(texts, _split(texts, left, links)))


def _classified(documents: DataFrame) -> DataFrame:
    """doc_id, row (a hash of id and text) and class_id of every document."""
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("node"), "text")
    found = connected_components(near_duplicate_links(texts))
    return (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("node"))
            .join(found, "node", "left")
            .select("doc_id", "row", F.coalesce("component", "node").alias("class_id")))


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id of every document; near and exact copies share a class.

    Texts of fewer than five words are only compared for equality.  All null
    texts form one class, and so do all empty ones.  Repeated ids are kept as
    separate rows.
    """
    return _classified(documents).select("doc_id", "class_id")


def one_per_class(documents: DataFrame) -> DataFrame:
    """``documents`` with the row of the smallest doc_id of each class only; null ids come last."""
    first = (_classified(documents).groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
             .select(F.col("first.row").alias("_row")))
    return (documents.withColumn("_row", F.xxhash64("doc_id", "text")).join(stored(first, "kept"), "_row", "left_semi")
            .dropDuplicates(["_row"]).drop("_row"))
