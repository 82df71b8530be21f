"""Product search against a brute-force Python search, including made-up odd texts."""

from __future__ import annotations

import os

import regex

from tests.builders import table
from vitrine.functions.text import TOKEN_PATTERN
from vitrine.operators.audit import search_products
from vitrine.sources.tables import read_table


def brute_force(rows, query):
    wanted = regex.findall(TOKEN_PATTERN, query.lower())
    if not wanted:
        return set()
    hits = set()
    for pid, name, desc in rows:
        text = " ".join(t for t in (name, desc) if t is not None).lower()
        tokens = set(regex.findall(TOKEN_PATTERN, text))
        tokens |= {t[:-1] for t in tokens if len(t) > 3 and t.endswith("s")}
        if all(w in tokens or (len(w) > 3 and w.endswith("s") and w[:-1] in tokens) for w in wanted):
            hits.add(pid)
    return hits


ROWS = [
    (1, "Blue Widgets", None), (2, "widget-stand", "A stand."), (3, None, "WIDGET!"),
    (4, "Wídget", "accents matter"), (5, "widgetry", "no whole token"), (6, "Gas", "gas bus"),
    (7, "Glass widgets", "Sturdy glass"), (8, None, None),
]


def test_search_rules(spark):
    df = table(spark, "products", [{"product_id": p, "name": n, "description": d} for p, n, d in ROWS])
    for query in ("widget", "Widgets", "glass widget", "gas", "bus", "glas", "", "  ", "wídget"):
        got = {r.product_id for r in search_products(df, query).collect()}
        assert got == brute_force(ROWS, query), query


def test_search_on_test_tables(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        df = read_table(spark, os.path.join(data_dir, scale), "products")
        rows = [tuple(r) for r in df.select("product_id", "name", "description").collect()]
        for query in ("widget", "steel", "the widgets"):
            got = {r.product_id for r in search_products(df, query).collect()}
            assert got == brute_force(rows, query), (scale, query)


def test_a_plural_search_finds_the_singular(spark):
    # Made-up products; the answers are written out by hand.
    products = spark.createDataFrame(
        [(1, "Widget", None), (2, "Two widgets", "blue"), (3, "Gadget", "no match"), (4, "Glas", "bus")],
        "product_id long, name string, description string")
    found = lambda query: sorted(r.product_id for r in search_products(products, query).collect())
    assert found("widgets") == [1, 2]
    assert found("widget") == [1, 2]
    assert found("blue widgets") == [2]
    assert found("bus") == [4]
