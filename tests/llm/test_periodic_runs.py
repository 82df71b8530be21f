"""Periodic runs against a brute-force search on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from vitrine.llm.periodic_runs import find_runs, summarise_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(seed: int) -> str:
    """Made-up text of few different words with stretches that repeat."""
    choose = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(choose.choice([1, 2, 3, 40]))] + ["é", "文"]
    words: list[str] = []
    while len(words) < choose.randrange(400):
        part = choose.choices(vocabulary, k=choose.randrange(1, 40))
        words += (part * choose.randrange(1, 8))[:choose.randrange(1, 200)]
    return choose.choice(["", " ", "\n"]) + choose.choice([" ", "\t\n", "  "]).join(words)


@pytest.mark.parametrize("largest_block", [1, 16, 1 << 14])
def test_runs_equal_brute_force(spark, largest_block):
    texts = {k: looping_text(k) for k in range(150)}
    found = find_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), largest_block).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        expected = brute_force(words)
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected
        repeated = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_periods_and_odd_rows(spark):
    choose = random.Random(1)
    passage = " ".join(str(choose.random()) for _ in range(3000))
    rows = [(1, " ".join([passage] * 5), 0), (None, None, 0), (2, "", 0), (3, " \n ", 0), (4, "so " * 7, 0), (4, "so " * 7, 0), (5, "x" * 300_000, 0)]
    found = summarise_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    none = hashlib.sha256(b"").hexdigest()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert (by_id[1].start, by_id[1].length, by_id[1].period, by_id[1].exponent_milli) == (0, 15_000, 3000, 5000)
    assert by_id[1].collapsed_sha256 == hashlib.sha256(passage.encode()).hexdigest()
    assert by_id[4].runs_sha256 == hashlib.sha256(b"0,7,1\n").hexdigest()
    for key in (None, 2, 3):
        assert (by_id[key].n_runs, by_id[key].start, by_id[key].runs_sha256, by_id[key].collapsed_sha256) == (0, None, none, none)
    assert summarise_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
