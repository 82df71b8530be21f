"""Removing stored runs, and searching products through the stored index."""

from __future__ import annotations

import os

import pytest

from tests.test_search import ROWS
from vitrine.operators.audit import search_products
from vitrine.operators.search_index import search_index, word_entries, write_index
from vitrine.sources.runs import RunStore
from vitrine.sources.tables import discard, new_run_folder


def test_only_replaced_runs_of_this_process_go(spark, tmp_path):
    store = RunStore(spark, "test-runs")
    runs = [store.write(spark.range(k)) for k in range(5)]
    for k in (0, 1, 2, 4):
        store.publish(runs[k])
    runs[0].readers = 1
    assert sorted(runs.index(r) for r in store.clean(2)) == [1, 3]
    assert sorted(runs.index(r) for r in store.clean(2)) == [1, 3]
    assert [store.read(runs[k]).count() for k in (0, 2, 4)] == [0, 2, 4]
    assert not os.path.exists(runs[1].folder.removeprefix("file:"))
    with pytest.raises(ValueError):
        store.clean(0)
    (tmp_path / "kept").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        discard(spark, str(tmp_path / "kept"))
    assert (tmp_path / "kept").exists()


def test_index_gives_the_rows_of_the_search(spark):
    products = spark.createDataFrame(ROWS, "product_id long, name string, description string")
    path = new_run_folder(spark, "test-index")
    write_index(word_entries(products), path)
    for query in ("widget", "widgets", "Blue widget", "a stand", "", "nothing", "café", "…"):
        expected = sorted(tuple(r) for r in search_products(products, query).collect())
        assert sorted(tuple(r) for r in search_index(spark, path, query).collect()) == expected, query
    plan = search_index(spark, path, "widget")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan or "bucket" in plan.split("PartitionFilters")[1][:80]
