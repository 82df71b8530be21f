"""Benchmark leaks on made-up items and documents, against a search of every text by edit distance."""

from __future__ import annotations

import random

import pytest

from vitrine.llm import decontamination

DOCUMENTS, ITEMS = "doc_id long, text string", "item_id long, text string"


def made_up(choose: random.Random, words: int) -> list[str]:
    return ["".join(choose.choices("abcdefghijklmnoprstuvw", k=choose.randint(4, 9))) for _ in range(words)]


def mistyped(choose: random.Random, words: list[str], share: float) -> list[str]:
    """Words of which so many have one letter replaced, added or left out."""
    out = list(words)
    for k in choose.sample(range(len(words)), round(share * len(words))):
        at = choose.randrange(len(out[k]))
        before, letter, after = out[k][:at], out[k][at], out[k][at + 1:]
        out[k] = choose.choice([before + "z" + after, before + "z" + letter + after, before + after])
    return out


def plain_edits(item: str, text: str) -> int:
    """Fewest edits that turn the item into a part of the text, by the textbook table."""
    above = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        row = [k]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def found(spark, documents, items):
    rows = decontamination.contaminated(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    return {(r.doc_id, r.item_id): r.similarity for r in rows}


def test_copies_with_typos_are_found_as_by_brute_force(spark):
    choose = random.Random(4)
    items, documents = [], []
    for size in (5, 8, 12, 25, 60):
        for share in (0, 0.1, 0.3, 0.5):
            for _ in range(10):
                item = made_up(choose, size)
                items.append((len(items), " ".join(item)))
                words = made_up(choose, 15) + mistyped(choose, item, share) + made_up(choose, 15)
                documents.append((len(documents), " ".join(words)))
    leaks = found(spark, documents, items)
    assert all(doc == item for doc, item in leaks)
    for k in range(0, len(items), 10):
        missed = sum((j, j) not in leaks for j in range(k, k + 10))
        assert missed <= (0 if k % 40 == 0 else 1)
    for k in range(0, len(items), 7):
        item, text = items[k][1], documents[k][1]
        assert leaks.get((k, k), 0.9) >= 0.8
        if (k, k) in leaks:
            assert leaks[k, k] == pytest.approx(1 - plain_edits(item, text) / len(item))


def test_half_copies_and_strangers_are_left_alone(spark):
    choose = random.Random(6)
    items = [(k, " ".join(made_up(choose, 30))) for k in range(20)]
    halves = [(k, " ".join(item.split()[:15] + made_up(choose, 30))) for k, item in items]
    assert found(spark, halves + [(100 + k, " ".join(made_up(choose, 200))) for k in range(20)], items) == {}


def test_case_spacing_and_scripts_without_spaces(spark):
    # Made-up sentences.
    items = [(1, "The Quick brown fox\njumps over a sleeping dog"), (2, "山上有一座古老的木屋门前种着三棵苹果树")]
    documents = [(1, "so THE QUICK  brown fox jumps\tover a sleeping dog."), (2, "听说山上有一座古老的木屋门前种着三棵苹果树真好看")]
    assert found(spark, documents, items) == {(1, 1): 1.0, (2, 2): 1.0}


def test_odd_rows_and_repeated_ids(spark):
    text = " ".join(made_up(random.Random(8), 20))
    documents = [(None, text), (1, None), (2, ""), (3, " \n"), (4, text), (4, text), (4, "other words"), (5, "long " * 100_000 + text)]
    items = [(7, text), (7, text), (8, text), (None, text), (9, None), (10, ""), (11, "yes")]
    assert set(found(spark, documents, items)) == {(d, i) for d in (None, 4, 5) for i in (7, 8, None)}
    assert found(spark, documents, []) == {} and found(spark, [], items) == {}


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    choose = random.Random(9)
    items = [(k, " ".join(made_up(choose, 12))) for k in range(40)]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    assert set(found(spark, [(k, f"before {text} after") for k, text in items], items)) == {(k, k) for k in range(40)}
