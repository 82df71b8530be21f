"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from vitrine.llm import manifest
from vitrine.llm.manifest import FIELDS, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(level: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes and the siblings of each, from the lowest level up."""
    siblings, under = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for pair in pairs:
            for node in pair:
                for i in under[node]:
                    siblings[i] += [level[other] for other in pair if other != node]
        under = [[i for node in pair for i in under[node]] for pair in pairs]
        level = [digest(*(level[node] for node in pair)) for pair in pairs]
    return level[0], siblings


def expected(rows):
    """(doc_id, leaf) -> (subroot, root, digest of the proof)."""
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in languages:
        members = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[2] == lang))
        trees[lang] = members, *climb([m[2] for m in members])
    root, above = climb([trees[lang][1] for lang in languages])
    return {(m[1] if m[0] else None, m[2]): (subroot, root, digest(*proof, *above[k]))
            for k, lang in enumerate(languages) for members, subroot, proofs in [trees[lang]] for m, proof in zip(members, proofs)}


def check(spark, rows):
    seen = F.struct(*(F.when((F.col("doc_id") % 3 == 0) & F.col("n_chars").isNotNull(), F.col(c) + 1).otherwise(F.col(c)).alias(c) if c == "n_chars"
                      else F.col(c) for c in FIELDS))
    found = verify(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", root int").withColumn("seen", seen)).collect()
    assert len(found) == len(rows)
    known = expected(rows)
    for r in found:
        assert (r.subroot, r.root, r.proof_sha256) == known[r.doc_id, r.leaf]
    changed = {r[0] for r in rows if r[0] is not None and r[0] % 3 == 0 and r[3] is not None}
    assert {r.doc_id for r in found if not r.verified} == changed


def test_manifest_equals_plain_tree(spark):
    choose = random.Random(2)
    rows = [(k, choose.choice(["web", None, "é:1"]), choose.choice(["en"] * 8 + [None, "de", "Z", "中"]), choose.choice([5, None]), f"text {k}")
            for k in range(1500)]
    check(spark, rows)
    check(spark, [*rows[:5], (None, None, None, None, None), (7000, "lone", "xx", 1, ""), (7000, "lone", "xx", 1, "other")])
    check(spark, [(1, "a", "en", 3, "one")])


def test_many_rounds_of_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)
    for count in (4, 5, 17, 70):
        check(spark, [(k, "s", "en" if k % 9 else f"l{k}", k, "t") for k in range(count)])


def test_empty_table(spark):
    seen = F.struct(*FIELDS)
    assert verify(spark.createDataFrame([], SCHEMA).withColumn("seen", seen)).collect() == []
