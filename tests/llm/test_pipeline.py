"""Every stage of the corpus pipeline on made-up odd rows and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import prose
from vitrine.sources.tables import keep, new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node int"


def folder(spark) -> str:
    """Made-up labels and benchmark items; the labels are of documents 0 to 199."""
    path = new_run_folder(spark, "test-corpus")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(prose(999, 20))), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark):
    rows = []
    for k in range(200):
        words = prose(k, 60)
        if k % 4 == 0:
            for at in random.Random(k).sample(range(60), 6):
                words[at] = "grumblewort"
        rows.append((k, " ".join(words)))
    leak = " ".join(prose(999, 20))
    rows += [(300, None), (301, ""), (None, "one without an id " + " ".join(prose(301, 30))),
             (None, f"{' '.join(prose(302, 30))} {leak} {' '.join(prose(303, 30))}"), (5, " ".join(prose(305, 60)) + f" {leak}"),
             (400, " ".join(prose(1, 60))), (401, " ".join(prose(306, 2000)))]
    return spark.createDataFrame([(k, text, "en", "s", len(text or ""), 1) for k, text in rows], SCHEMA)


def test_stages_keep_clean_documents_and_drop_the_others(spark):
    path, docs = folder(spark), documents(spark)
    before = {(r.doc_id, r.text) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        kept = keep("test-stage")(stage(spark, docs, path))
        after = {(r.doc_id, r.text) for r in kept.collect()}
        gone = before - after
        if name == "toxicity":
            insulting = {k for k, text in before if text and "grumblewort" in text}
            assert len(insulting) == 50 and len({k for k, _ in gone} & insulting) >= 45 and {k for k, _ in gone} <= insulting
        elif name in ("line dedup", "near dedup"):
            assert {k for k, _ in gone} <= {400, 301, 300}
        elif name == "decontamination":
            assert sorted((k is None, k or 0) for k, _ in gone) == [(False, 5), (True, 0)]
            assert any(k == 5 for k, _ in after)  # shares its id with a leak only
        else:
            assert after == before and {"padded_to", "shard", "batch"} <= set(kept.columns)
        if name != "packing":
            assert kept.columns == docs.columns
        docs, before = kept, after


def test_stages_accept_empty_tables(spark):
    path, docs = folder(spark), documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, path).collect() == []
