"""Documents dealt to shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns ``REPLICAS`` points of a ring, and a document belongs to the first
point clockwise from the hash of its id.  No shard takes more than its part of all
bytes, plus ``HEADROOM``.  What does not fit continues clockwise past full shards to
the next one with room.  So balance is guaranteed, and when shards are added or
removed most documents stay where they are.

Only sums over ``LANES`` slices of each arc of the ring are brought together, a few
thousand rows whatever the size of the table.  They say where on the line of its
documents a shard is full, and which shards take the overflow in turn.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

REPLICAS = 64
LANES = 32
HEADROOM = 0.001
_RING = 1 << 32


def ring(shards: int) -> list[tuple[int, int]]:
    """(position, shard) of all virtual nodes, clockwise; a shard's nodes do not depend on the others."""
    return sorted({zlib.crc32(f"shard {s} node {r}".encode()): s for s in range(shards) for r in range(REPLICAS)}.items())


def _arc(point: Column, nodes: list[tuple[int, int]]) -> Column:
    """Number of the first node at or clockwise after ``point``.

    Nodes are looked up by cells of the ring, so each document meets one or two of them.
    """
    cells = 4 * len(nodes)
    positions = [p for p, _ in nodes]
    width = _RING // cells
    before = [sum(p < c * width for p in positions) for c in range(cells + 2)]
    cell = F.floor(point / width).cast("int")
    first = F.element_at(F.array(*map(F.lit, before)), cell + 1)
    near = F.slice(F.array(*(F.lit(p).cast("long") for p in positions)), first + 1,
                   F.element_at(F.array(*map(F.lit, before)), cell + 2) - first)
    return ((first + F.size(F.filter(near, lambda p: p < point))) % len(nodes)).cast("int")


def _takes(slices: DataFrame, shards: int, limit: int) -> DataFrame:
    """One row: ``takes``, the intervals of the overflow, in ring order, that each shard takes.

    The overflow walks twice round the ring.  At each node the shard takes what it has
    room for from the front, and the node's own overflow joins at the back.
    """
    arcs = slices.groupBy("arc").agg(F.first("shard").alias("shard"), F.sum("kept").alias("kept"), F.sum("over").alias("over"))
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.greatest(F.lit(0), F.lit(limit) - F.aggregate(
        F.filter("arcs", lambda a: a["shard"] == s), F.lit(0).cast("long"), lambda total, a: total + a["kept"])))
    walk = """aggregate(
        concat(transform(arcs, a -> struct(a.shard as shard, a.over as joins)), transform(arcs, a -> struct(a.shard as shard, 0L as joins))),
        struct(room, 0L as head, 0L as tail, cast(array() as array<struct<start: long, end: long, shard: int>>) as takes),
        (s, v) -> struct(
            transform(s.room, (r, i) -> if(i = v.shard, r - least(r, s.tail - s.head), r)) as room,
            s.head + least(s.room[v.shard], s.tail - s.head) as head,
            s.tail + v.joins as tail,
            if(least(s.room[v.shard], s.tail - s.head) > 0,
               concat(s.takes, array(struct(s.head as start, s.head + least(s.room[v.shard], s.tail - s.head) as end, v.shard as shard))),
               s.takes) as takes),
        s -> s.takes)"""
    return (arcs.agg(F.array_sort(F.collect_list(F.struct("arc", "shard", "kept", "over"))).alias("arcs"))
            .withColumn("room", held).select(F.expr(walk).alias("takes")))


def shard(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every row of ``documents`` (doc_id, text).

    Returns doc_id, size (bytes of the text and one for its end), text_crc32, law
    (``bytes``: the shards' sizes are nearly equal), shard, slot (from 0 without gaps
    in each shard) and grown_shard (null: another shard may also move rows between old
    ones).  A null text is an empty one, null ids are one key, equal rows may go to
    different shards, and a single text larger than a shard's part stays whole.  Other
    columns are ignored.
    """
    nodes = ring(shards)
    text = F.coalesce("text", F.lit(""))
    point = F.pmod(F.xxhash64("doc_id"), F.lit(_RING))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                            point.alias("point"))
    owners = F.array(*(F.lit(s) for _, s in nodes))
    lane = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(LANES)).cast("int")
    rows = rows.withColumn("arc", _arc(F.col("point"), nodes)).withColumn("lane", lane)
    rows = stored(rows.withColumn("home", F.element_at(owners, F.col("arc") + 1)), "shard-keys")

    slices = rows.groupBy("home", "arc", "lane").agg(F.sum("size").alias("bytes"))
    limit = int((slices.agg(F.sum("bytes")).first()[0] or 0) * (1 + HEADROOM) / shards) + 1
    earlier = F.sum("bytes").over(Window.partitionBy("home").orderBy("arc", "lane").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("start", F.coalesce(earlier, F.lit(0)))
    kept = F.greatest(F.lit(0), F.least(F.col("bytes"), F.lit(limit) - F.col("start")))
    slices = slices.withColumn("kept", kept).withColumn("over", F.col("bytes") - F.col("kept"))
    joined = F.sum("over").over(Window.orderBy("arc", "lane").rowsBetween(Window.unboundedPreceding, -1))
    slices = stored(slices.withColumn("queued", F.coalesce(joined, F.lit(0))), "shard-slices")
    takes = _takes(slices.withColumnRenamed("home", "shard"), shards, limit).first()["takes"]

    in_slice = Window.partitionBy("arc", "lane").orderBy("doc_id", "size", "text_crc32")
    before = F.coalesce(F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before).join(slices.select("arc", "lane", "kept", "queued"), ["arc", "lane"])
    place = F.col("queued") + F.col("before") - F.col("kept")
    taker = F.array(*(F.struct(F.lit(t["end"]).cast("long").alias("end"), F.lit(t["shard"]).alias("shard")) for t in takes))
    taken = F.element_at(F.filter(taker, lambda t: place < t["end"]), 1)["shard"] if takes else F.col("home")
    rows = rows.withColumn("shard", F.when(F.col("before") < F.col("kept"), F.col("home")).otherwise(taken))
    own = F.row_number().over(Window.partitionBy("arc", "lane", "shard").orderBy("doc_id", "size", "text_crc32"))
    rows = stored(rows.select("doc_id", "size", "text_crc32", "arc", "lane", "shard", own.alias("own")), "shard-rows")
    counts = rows.groupBy("shard", "arc", "lane").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("arc", "lane").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "arc", "lane", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return rows.join(counts, ["shard", "arc", "lane"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("earlier") + F.col("own") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
