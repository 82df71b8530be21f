"""Corpus operators on small made-up rows, against brute force or known answers."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from vitrine.llm import decontamination, line_dedup, line_rules, near_duplicates, packing, url_filter
from vitrine.llm.components import connected_components
from vitrine.llm.preferences import conversations, format_preferences

SCHEMA = "doc_id long, text string"
#: Made-up odd rows: null id, null and empty texts, blanks, repeated rows, one very long text.
ODD = [(None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "same row"), (4, "same row"), (5, "é ß 中文 ¿?"),
       (6, "long text " * 60_000), (7, "x" * 300_000)]


def prose(seed: int, words: int = 120) -> list[str]:
    """Made-up words in random order."""
    choose = random.Random(seed)
    return ["".join(choose.choices("abcdefghijklmnop", k=choose.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "en", 1, 2) for row in ODD], SCHEMA + ", lang string, score int, batch int")


def test_line_join_equals_brute_force(spark):
    choose = random.Random(5)
    vocabulary = prose(1, 14)
    rows = [(k, "\n".join(" ".join(choose.sample(vocabulary, choose.randint(1, 10))) for _ in range(6))) for k in range(60)]
    lines = [(k, n, frozenset(line.split())) for k, text in rows for n, line in enumerate(text.split("\n"))]
    expected = {(k, n) for i, (k, n, a) in enumerate(lines) if any(5 * len(a & b) >= 4 * len(a | b) for *_, b in lines[:i])}
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, m.line) for r in found for m in r.matches or [] if m.removed} == expected
    texts = dict(rows)
    for r in found:
        assert r.text == "\n".join(t for n, t in enumerate(texts[r.doc_id].split("\n")) if (r.doc_id, n) not in expected)


def test_lines_of_frequent_words_meet_by_pairs_of_them(spark):
    from pyspark.sql import functions as F

    choose, vocabulary = random.Random(6), prose(2, 24)
    rows = [(k, " ".join(choose.sample(vocabulary, choose.randint(4, 12)))) for k in range(4000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    firsts = line_dedup.describe_lines(documents).select(F.explode("firsts").alias("first"))
    assert firsts.groupBy("first").count().agg(F.max("count")).first()[0] < 700  # a single word is in over 1,000 lines
    sets = {sum(1 << vocabulary.index(word) for word in text.split()) for _, text in rows}
    links = sum(5 * (a & b).bit_count() >= 4 * (a | b).bit_count() for a in sets for b in sets) - len(sets)
    found = line_dedup.repeated_lines(documents).select("class_id", "links").distinct()
    assert found.agg(F.sum("links")).first()[0] == links > 0


def test_lines_of_a_very_long_text_are_compared(spark):
    lines = [f"w{k} x{k} common" for k in range(300_000)]
    lines[290_000:290_010] = lines[270_000:270_010]
    found = line_dedup.repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], SCHEMA)).where("removed")
    assert sorted(r.line for r in found.collect()) == list(range(290_000, 290_010))


def test_lines_are_removed_from_few_texts_at_a_time(spark):
    texts = pa.array(["\n".join(f"text {k} line {n}" for n in range(1000)) for k in range(500)])
    tracemalloc.start()
    try:
        cleaned = line_dedup._without.func(texts, pa.array([[0, 999]] * 500))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cleaned[499].as_py() == "\n".join(f"text 499 line {n}" for n in range(1, 999))
    assert peak < texts.nbytes / 2


def test_near_copies_share_a_class(spark):
    rows = [(k, " ".join(prose(k))) for k in range(30)]
    for k in range(30, 60):  # every copy has a few words changed
        words = prose(k % 10)
        for at in random.Random(k).sample(range(len(words)), 5):
            words[at] = "changed"
        rows.append((k, " ".join(words)))
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(classes[k] == classes[k % 10] for k in range(30, 60))
    assert len(set(classes.values())) == 30
    kept = near_duplicates.one_per_class(spark.createDataFrame(rows + rows[:3], SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))


def test_copies_are_found_among_texts_that_share_a_passage(spark):
    passage, rows = prose(7, 156), []
    for k in range(200):
        words = passage + prose(1000 + k, 44)
        rows.append((k, " ".join(words)))
        for at in random.Random(k).sample(range(200), 16):
            words[at] = f"changed{k}"
        rows.append((1000 + k, " ".join(words)))
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(classes[k] == classes[1000 + k] for k in range(200)) >= 199
    assert len(set(classes.values())) >= 199


def test_copies_are_found_where_every_shingle_is_frequent(spark):
    import itertools

    # Made-up texts of four out of ten passages: unlike ones share up to 75 % of their words, and only copies all four.
    passages, rows = [prose(20 + k, 40) for k in range(10)], []
    for k, chosen in enumerate(itertools.combinations(passages, 4)):
        words = sum(chosen, [])
        rows.append((k, " ".join(words)))
        for at in (20, 60, 100, 140):
            words[at] = f"changed{k}"
        rows.append((1000 + k, " ".join(words)))
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(classes[k] == classes[1000 + k] for k in range(210))
    assert len(set(classes.values())) == 210


def test_banded_similarity_counts_common_words():
    import numpy as np

    a = np.arange(100, dtype=np.uint32)
    assert near_duplicates.banded_similarity(a, a, 0.8) == 1
    assert near_duplicates.banded_similarity(a, np.delete(a, [3, 50]), 0.8) == pytest.approx(2 * 98 / 198)
    assert near_duplicates.banded_similarity(a, a[::-1].copy(), 0.8) < 0.1
    assert near_duplicates.banded_similarity(a, a[:0], 0.8) == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edited_items_are_found(spark):
    items = [(k, " ".join(prose(1000 + k, 25))) for k in range(8)]
    rows = [(100 + k, " ".join(prose(k))) for k in range(8)]
    for k, item in items:
        words = item.split()
        words[12] = "other"
        rows.append((k, " ".join([*prose(50 + k), *words, *prose(80 + k)])))
    found = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(8)}


def test_line_rule_counts_equal_brute_force(spark, odd):
    extra = spark.createDataFrame([(20, "a b c a b c a\n\na b c\na b c"), (21, " ".join(prose(3)) + "."), (22, "# | # | a b")], SCHEMA)
    rows = odd.select("doc_id", "text").where("doc_id <> 4").unionByName(extra)
    found = {r.doc_id: r for r in line_rules.judge_documents(rows).collect()}
    for doc_id, text in ((r.doc_id, r.text or "") for r in rows.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    assert found[21].kept and not found[20].kept


def test_batches_keep_every_row_within_the_budget(spark, odd):
    packed = packing.pack(odd, budget=1000).collect()
    assert len(packed) == len(ODD)
    batches = Counter((r.padded_to, r.shard, r.batch) for r in packed)
    assert all(n == 1 or n * padded <= 1000 for (padded, *_), n in batches.items())
    assert all(r.n_tokens <= r.padded_to for r in packed)


def test_boundaries_have_least_padding():
    import itertools

    import numpy as np

    lengths, counts = np.array([1.0, 2, 5, 9, 10, 30]), np.array([5.0, 1, 7, 2, 2, 1])
    cost = lambda ends: sum(n * (min(e for e in ends if e >= size) - size) for size, n in zip(lengths, counts))
    best = min(cost((*ends, 30)) for ends in itertools.combinations(lengths[:-1], 2))
    assert cost(packing.best_boundaries(lengths, counts, 3)) == best
    choose = np.random.default_rng(1)
    for buckets in (1, 2, 4, 12):
        lengths = np.unique(choose.integers(0, 5000, 9)).astype(float)
        counts = choose.integers(1, 40, len(lengths)).astype(float)
        best = min(cost((*ends, lengths[-1])) for ends in itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1))
        assert cost(packing.best_boundaries(lengths, counts, buckets)) == best


def test_long_texts_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    documents = spark.createDataFrame([(k % 7, "w " * 50) for k in range(100)], SCHEMA)
    packed = packing.pack(documents, budget=200).collect()
    shards = Counter(r.shard for r in packed)
    assert len(packed) == 100 and len({(r.padded_to, r.shard) for r in packed}) > 1, shards


def test_shared_turns_become_the_prompt(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (2, 0, None, "Hi"), (2, 1, "assistant", None)]
    chats = {r.conv_id: r.turns for r in conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert [len(chats[1]), len(chats[2])] == [2, 2]
    side = "array<struct<role: string, text: string>>"
    parts = [(None, "Hi"), ("assistant", None)]
    pairs = spark.createDataFrame([(1, chats[1], chats[2]), (2, chats[1], chats[1]), (3, None, chats[1]), (4, parts, parts)],
                                  f"pair_id long, chosen {side}, rejected {side}")
    one, equal, none, partial = format_preferences(pairs).orderBy("pair_id").collect()
    assert partial.shared_turns == 2 and partial.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\n<|end|>\n"
    assert format_preferences(pairs.limit(0)).collect() == []
    assert one.shared_turns == 1 and one.prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert equal.shared_turns == 2 and equal.chosen == [] == equal.rejected
    assert none.shared_turns == 0 and none.chosen == [] and len(none.rejected) == 4


def test_url_rules_and_lists(spark):
    urls = ["https://a.example.net/en/1", "http://X.NET/b?c", "http://x.net", "http://example.com/de/", "http://q.org/fr/1", None, "plain",
            "https://spam-farm.example.org/en/", "https://fine.example.org/en/#a"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    assert (found[1].host, found[1].path) == ("x.net", "/b") and found[5].host == "" == found[6].path


def test_url_lists_end_on_many_different_keys(spark, monkeypatch):
    build, levels = url_filter.build, []

    def counted(*args):
        levels.append(args)
        assert len(levels) < 40, "the cascade does not end"
        return build(*args)

    monkeypatch.setattr(url_filter, "build", counted)
    pages = spark.range(300_000).selectExpr("id as page_id", "concat('http://h', id, if(id % 1000 = 0, '.net', '.com'), '/a') as url")
    found = url_filter.judge_urls(pages).groupBy("verdict").count().collect()
    assert {r.verdict: r["count"] for r in found} == {"allow": 299_700, "block": 300}


def made_up_classes(spark, toxic, ordinary):
    """Documents and labels of made-up texts, toxic ones first."""
    rows = [(k, text, int(k < len(toxic))) for k, text in enumerate([*toxic, *ordinary])]
    documents = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    return documents, documents.select("doc_id", "toxic")
