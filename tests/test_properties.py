"""Randomised comparisons with brute-force versions: the category walk and product search."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.test_categories import brute_force as walk_brute_force
from tests.test_search import brute_force as search_brute_force
from vitrine.operators.audit import search_products
from vitrine.operators.categories import category_ancestry


@st.composite
def forests(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for cid in range(1, n + 1):
        # Parents point anywhere: roots, other nodes, themselves, or ids that do not exist.
        parent = draw(st.one_of(st.none(), st.integers(min_value=1, max_value=n + 3)))
        rows.append({"category_id": cid, "parent_category_id": parent, "slug": f"s{cid}"})
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(forests())
def test_walk_matches_brute_force(spark, rows):
    got = {r.category_id: (r.root_category_id, r.depth, r.path, r.status)
           for r in category_ancestry(table(spark, "categories", rows)).collect()}
    assert got == walk_brute_force(rows)


words = st.sampled_from(["widget", "Widgets", "glass", "glas", "gas", "bus", "Wídget", "ÆON",
                         "straße", "x1", "42", "über", "widgetry", "news", "new"])
texts = st.lists(st.one_of(words, st.text(min_size=0, max_size=4)), max_size=8).map(" ".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)),
                min_size=1, max_size=15),
       st.sampled_from(["widget", "widgets glass", "news", "über 42", "bus", "glas", ""]))
def test_search_matches_brute_force(spark, docs, query):
    rows = [(i, name, desc) for i, (name, desc) in enumerate(docs)]
    df = table(spark, "products", [{"product_id": p, "name": n, "description": d} for p, n, d in rows])
    got = {r.product_id for r in search_products(df, query).collect()}
    assert got == search_brute_force(rows, query)
