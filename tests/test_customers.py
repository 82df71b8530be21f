"""Exact quantiles, customer scores, cart orders and row versions against plain versions on made-up rows."""

from __future__ import annotations

import random
from fractions import Fraction

from tests.builders import table
from vitrine.functions.quantiles import exact_quantiles
from vitrine.operators.carts import cart_orders
from vitrine.operators.customers import customer_scores
from vitrine.operators.history import row_versions


def test_quantiles_equal_a_sorted_list(spark):
    choose = random.Random(2)
    rows = [(choose.choice("aab") if k % 9 else None, choose.choice([0, 7, choose.randrange(10 ** choose.randrange(1, 12))])) for k in range(900)]
    shares = [Fraction(1, 5), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    found = exact_quantiles(spark.createDataFrame(rows + [("c", None)], "k string, v long"), ["k"], "v", shares).collect()
    assert {r.k for r in found} == {"a", "b", None}
    for r in found:
        values = sorted(v for k, v in rows if k == r.k)
        assert r.quantiles == [values[-(-len(values) * s.numerator // s.denominator) - 1] for s in shares]


def test_scores_count_the_customers_below(spark):
    choose = random.Random(5)
    orders = [(choose.randrange(60), choose.choice(["EUR", None]), 20260100 + choose.randrange(1, 29), choose.randrange(0, 400)) for _ in range(300)]
    frame = spark.createDataFrame(orders, "customer_key long, currency string, date_key long, cents long").selectExpr(
        "customer_key", "currency", "date_key", "cast(cents / 100 as decimal(38,2)) as recognized_revenue")
    found = customer_scores(frame).collect()
    for r in found:
        peers = [p for p in found if p.currency == r.currency]
        for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
            assert r[score] == 1 + 5 * sum(p[value] < r[value] for p in peers) // len(peers)
    assert len(found) == len({o[:2] for o in orders if o[3]})


def test_a_cart_takes_the_order_with_most_common_variants(spark):
    at, later = "2026-03-01T10:00:00.900000+00:00", "2026-03-01T10:00:00.100000+00:00"
    cart = lambda k, user, status="converted": {"cart_id": k, "user_id": user, "status": status, "created_at": "2026-03-01T09:59:58Z", "updated_at": at}
    lines = lambda key, held: [{key: k, "variant_id": v} for k, variants in held.items() for v in variants]
    found = cart_orders(
        table(spark, "carts", [cart(1, None), cart(2, 7), cart(3, 9), cart(4, None, "abandoned"), cart(5, None)]),
        table(spark, "cart_items", lines("cart_id", {1: [1, 2, 2, 3], 2: [1], 3: [1], 4: [1]})),
        table(spark, "shop_orders", [{"order_id": k, "user_id": user, "ordered_at": later} for k, user in ((10, 7), (11, None), (12, 7))]),
        table(spark, "order_items", lines("order_id", {10: [1], 11: [2, 3, 3, 4], 12: [1, 5]}))).collect()
    assert sorted(tuple(r) for r in found if r.order_id) == [(1, 11, 2, 2, 1, 1), (2, 10, 2, 1, 0, 0)]
    assert sorted(tuple(r) for r in found if not r.order_id) == [(3, *[None] * 5), (5, *[None] * 5)]


def test_versions_restore_every_snapshot(spark):
    choose, days = random.Random(7), [f"2026-01-{d:02}" for d in range(1, 9)]
    rows = [(k, choose.choice(["x", "y", None]), day) for k in range(12) for day in days if day != days[3] and choose.random() < 0.8]
    found = row_versions(spark.createDataFrame(rows, "k long, v string, dt string"), ["k", "v"], "dt", days).collect()
    for day in days:
        valid = {(r.k, r.v) for r in found if str(r.valid_from) <= day and (r.valid_to is None or day < str(r.valid_to))}
        assert valid == {(k, v) for k, v, d in rows if d == day}
    assert all((r.k, r.v, str(r.valid_to)) not in rows for r in found)
