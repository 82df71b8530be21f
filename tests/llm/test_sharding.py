"""Shards of a consistent-hash ring: balance, completeness and limited movement."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from vitrine.llm.sharding import HEADROOM, ring, shard

SCHEMA = "doc_id long, text string"


def sizes(rows) -> Counter:
    total = Counter()
    for r in rows:
        total[r.shard] += r.size
    return total


def test_balance_slots_and_columns(spark):
    choose = random.Random(4)
    texts = {k: "é" * choose.choice([0, 3, 50, 2000]) for k in range(6000)}
    rows = shard(spark.createDataFrame([(*t, 1) for t in texts.items()], SCHEMA + ", shard int")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    held = sizes(rows)
    part = sum(held.values()) / 8
    largest = max(r.size for r in rows)
    assert max(held.values()) <= part * (1 + HEADROOM) + 2 * largest
    assert min(held.values()) >= part * (1 - 7 * HEADROOM) - 14 * largest
    for number in range(8):
        slots = sorted(r.slot for r in rows if r.shard == number)
        assert slots == list(range(len(slots)))


def test_few_documents_move_when_a_shard_is_added(spark):
    documents = spark.createDataFrame([(k, "text " * 20) for k in range(6000)], SCHEMA)
    before = {r.doc_id: r.shard for r in shard(documents, 8).collect()}
    after = {r.doc_id: r.shard for r in shard(documents, 9).collect()}
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.4  # hashing anew moves 8 of 9


def test_documents_with_room_stay_at_their_node(spark):
    """With equal texts, the documents that left their own shard are only those above its part."""
    rows = shard(spark.createDataFrame([(k, "") for k in range(4000)], SCHEMA)).collect()
    assert set(Counter(r.shard for r in rows).values()) <= set(range(490, 503))
    assert len(ring(8)) == 8 * 64 and set(ring(8)) < set(ring(9))


def test_odd_rows(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "same"), (3, "same"), (4, "x" * 300_000)]
    found = shard(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 6), (1, 1), (2, 1), (3, 5), (3, 5), (4, 300_001)]
    assert shard(spark.createDataFrame([], SCHEMA)).collect() == []
