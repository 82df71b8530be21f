"""The category walk against a brute-force walk, with orphans and cycles."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tests.builders import table
from vitrine.operators import gold as G
from vitrine.operators.categories import category_ancestry, category_revenue_rollup
from vitrine.operators.silver import stg_categories, stg_product_variants, stg_products
from vitrine.sources.tables import read_table


def brute_force(rows):
    parent = {r["category_id"]: r["parent_category_id"] for r in rows}
    slug = {r["category_id"]: r["slug"] for r in rows}
    out = {}
    for cid in parent:
        chain, cur, status = [cid], cid, None
        while True:
            p = parent[cur]
            if p is None:
                status = "ok"
                break
            if p not in parent:
                status = "orphan"
                break
            if p in chain:
                status = "cycle"
                break
            chain.append(p)
            cur = p
        if status == "ok":
            out[cid] = (chain[-1], len(chain) - 1, "/".join(slug[c] for c in reversed(chain)), "ok")
        else:
            out[cid] = (None, None, None, status)
    return out


TREE = [
    {"category_id": 1, "parent_category_id": None, "slug": "home"},
    {"category_id": 2, "parent_category_id": 1, "slug": "kitchen"},
    {"category_id": 3, "parent_category_id": 2, "slug": "pans"},
    {"category_id": 4, "parent_category_id": None, "slug": "garden"},
    {"category_id": 5, "parent_category_id": 99, "slug": "lost"},
    {"category_id": 6, "parent_category_id": 5, "slug": "lost-child"},
    {"category_id": 7, "parent_category_id": 8, "slug": "a"},
    {"category_id": 8, "parent_category_id": 7, "slug": "b"},
    {"category_id": 9, "parent_category_id": 8, "slug": "under-cycle"},
    {"category_id": 10, "parent_category_id": 10, "slug": "self"},
]


def test_walk_matches_brute_force(spark):
    got = {r.category_id: (r.root_category_id, r.depth, r.path, r.status)
           for r in category_ancestry(table(spark, "categories", TREE)).collect()}
    assert got == brute_force(TREE)


def test_walk_on_test_tables(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        df = read_table(spark, os.path.join(data_dir, scale), "categories")
        rows = [r.asDict() for r in df.select("category_id", "parent_category_id", "slug").collect()]
        got = {r.category_id: (r.root_category_id, r.depth, r.path, r.status)
               for r in category_ancestry(df).collect()}
        assert got == brute_force(rows)


def test_rollup_to_roots(spark):
    cats = stg_categories(table(spark, "categories", TREE))
    products = stg_products(table(spark, "products", [
        {"product_id": 1, "category_id": 3}, {"product_id": 2, "category_id": 6}]))
    variants = stg_product_variants(table(spark, "product_variants", [
        {"variant_id": 10, "product_id": 1}, {"variant_id": 20, "product_id": 2}]))
    dim = G.dim_product(variants, products, cats)
    fact_schema = "order_id bigint, date_key bigint, product_key bigint, currency string, " \
                  "has_captured_payment boolean, qty bigint, line_total decimal(12,2)"
    lines = spark.createDataFrame([
        (1, 20260105, 10, "USD", True, 2, Decimal("10.00")),
        (2, 20260120, 10, "USD", True, 1, Decimal("5.00")),
        (3, 20260120, 10, "USD", False, 9, Decimal("99.00")),
        (4, 20260120, 20, "USD", True, 1, Decimal("1.00")),
        (5, None, 99, None, True, 1, Decimal("2.00")),
    ], fact_schema)
    out = category_revenue_rollup(lines, dim, category_ancestry(table(spark, "categories", TREE)))
    got = {(r.root_category_id, r.currency, r.period_start): (r.merchandise_revenue, r.units)
           for r in out.collect()}
    assert got == {(1, "USD", dt.date(2026, 1, 1)): (Decimal("15.00"), 3),
                   (None, "USD", dt.date(2026, 1, 1)): (Decimal("1.00"), 1),
                   (None, None, None): (Decimal("2.00"), 1)}


def test_deep_chain_stays_linear(spark):
    # A twelve-level chain: each round's plan must not contain all earlier rounds.
    rows = [{"category_id": 1, "parent_category_id": None, "slug": "c1"}] + [
        {"category_id": i, "parent_category_id": i - 1, "slug": f"c{i}"} for i in range(2, 13)]
    got = {r.category_id: (r.root_category_id, r.depth, r.path, r.status)
           for r in category_ancestry(table(spark, "categories", rows)).collect()}
    assert got == brute_force(rows)
    assert got[12][1] == 11 and got[12][2].count("/") == 11
