"""Gold models on golden cases, plus empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.builders import table
from vitrine.operators import gold as G
from vitrine.operators.silver import (
    stg_categories, stg_order_items, stg_orders, stg_payments, stg_product_variants,
    stg_products, stg_users,
)
from vitrine.schemas import GOLD_CONTRACTS
from vitrine.sources.publish import contract_differences

D = Decimal


def test_dim_customer(spark):
    # The account data below is made up for the test.
    users = table(spark, "users", [
        {"user_id": 1, "is_active": True, "created_at": "2026-01-10T14:00:00Z"},
        {"user_id": 2, "is_active": False, "created_at": "2026-02-11T15:00:00Z"},
        {"user_id": 3, "is_active": True, "created_at": "2026-03-12T16:00:00Z",
         "deleted_at": "2026-09-08T12:00:00Z", "email": "made-up@example.test"},
    ])
    out = G.dim_customer(stg_users(users))
    assert not contract_differences(out.schema, GOLD_CONTRACTS["dim_customer"])
    rows = sorted(out.collect())
    assert [(r.customer_key, r.is_active, r.is_deleted) for r in rows] == [
        (1, True, False), (2, False, False), (3, True, True)]
    assert rows[0].created_at_utc == dt.datetime(2026, 1, 10, 14, 0)


def test_dim_date(spark):
    orders = table(spark, "shop_orders", [
        {"order_id": 1, "ordered_at": "2021-01-01T01:30:00Z"},
        {"order_id": 2, "ordered_at": "2026-09-08T10:00:00Z"},
        {"order_id": 3, "ordered_at": "2026-09-08T22:00:00Z"},
        {"order_id": 4, "ordered_at": None},
    ])
    out = G.dim_date(stg_orders(orders))
    assert not contract_differences(out.schema, GOLD_CONTRACTS["dim_date"])
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [
        (20210101, dt.date(2021, 1, 1), 1, 5, 53, 1, "January", 1, 2021),
        (20260908, dt.date(2026, 9, 8), 8, 2, 37, 9, "September", 3, 2026),
    ]


def test_dim_product_keeps_orphans(spark):
    variants = table(spark, "product_variants", [
        {"variant_id": 1000, "product_id": 100, "sku": "CAM-BLK", "name": "Black",
         "price": "1299.90", "currency": "USD", "is_active": True},
        {"variant_id": 1001, "product_id": 100, "sku": "CAM-SLV", "name": "Silver",
         "price": "1349.90", "currency": "USD", "is_active": False},
        {"variant_id": 2000, "product_id": 200, "sku": "NOV-HC", "name": "Hardcover",
         "price": "39.90", "currency": "BRL", "is_active": True},
        {"variant_id": 3000, "product_id": 300, "sku": "ORPHAN", "name": "None",
         "price": "1.00", "currency": "EUR", "is_active": True},
    ])
    products = table(spark, "products", [
        {"product_id": 100, "category_id": 10, "name": "Camera", "is_active": True},
        {"product_id": 200, "category_id": 20, "name": "Novel", "is_active": False},
    ])
    categories = table(spark, "categories", [
        {"category_id": 10, "name": "Electronics"}, {"category_id": 20, "name": "Books"},
    ])
    out = G.dim_product(stg_product_variants(variants), stg_products(products),
                        stg_categories(categories))
    assert not contract_differences(out.schema, GOLD_CONTRACTS["dim_product"])
    rows = {r.product_key: tuple(r) for r in out.collect()}
    assert rows[1000] == (1000, 100, "CAM-BLK", "Camera", "Black", 10, "Electronics",
                          D("1299.90"), "USD", True, True)
    assert rows[1001][4] == "Silver" and rows[1001][10] is False
    assert rows[2000] == (2000, 200, "NOV-HC", "Novel", "Hardcover", 20, "Books",
                          D("39.90"), "BRL", False, True)
    assert rows[3000][3] is None and rows[3000][5] is None and rows[3000][6] is None


def _orders_and_payments(spark):
    orders = []
    totals = {1: ("paid", "USD", 100, 0, 0, 100), 2: ("pending", "USD", 75, 0, 0, 75),
              3: ("pending", "BRL", 50, 0, 0, 50), 4: ("cancelled", "BRL", 25, 0, 0, 25),
              5: ("paid", "EUR", 110, 10, 0, 100), 6: ("pending", "EUR", 40, 5, 5, 40)}
    for n, (status, cur, sub, disc, ship, grand) in totals.items():
        orders.append({"order_id": n, "user_id": 100 + n, "order_number": f"ORD-00{n}",
                       "status": status, "currency": cur, "subtotal": sub,
                       "discount_total": disc, "shipping_total": ship, "grand_total": grand,
                       "ordered_at": f"2026-09-0{n}T10:00:00Z"})
    payments = [
        {"payment_id": 1, "order_id": 1, "amount": 100, "status": "captured", "currency": "USD"},
        {"payment_id": 2, "order_id": 2, "amount": 75, "status": "pending", "currency": "USD"},
        {"payment_id": 3, "order_id": 3, "amount": 50, "status": "failed", "currency": "BRL"},
        {"payment_id": 4, "order_id": 4, "amount": 25, "status": "refunded", "currency": "BRL"},
        {"payment_id": 5, "order_id": 5, "amount": 40, "status": "captured", "currency": "EUR"},
        {"payment_id": 6, "order_id": 5, "amount": 60, "status": "captured", "currency": "EUR"},
    ]
    return (stg_orders(table(spark, "shop_orders", orders)),
            stg_payments(table(spark, "payments", payments)))


def test_fct_orders(spark):
    orders, payments = _orders_and_payments(spark)
    out = G.fct_orders(orders, payments)
    assert not contract_differences(out.schema, GOLD_CONTRACTS["fct_orders"])
    rows = {r.order_id: r for r in out.collect()}
    expected = {1: (100, 0, 1, 1, 0), 2: (0, 0, 1, 0, 0), 3: (0, 0, 1, 0, 0),
                4: (0, 25, 1, 0, 1), 5: (100, 0, 2, 2, 0), 6: (0, 0, 0, 0, 0)}
    for n, (rev, ref, cnt, cap, refn) in expected.items():
        r = rows[n]
        assert (r.recognized_revenue, r.refunded_amount) == (D(rev), D(ref))
        assert (r.payment_count, r.captured_payment_count, r.refunded_payment_count) == (cnt, cap, refn)
        assert r.date_key == 20260900 + n and r.customer_key == 100 + n
    assert rows[5].currency == "EUR" and rows[5].grand_total == D("100.00")


def test_fct_order_items(spark):
    orders, payments = _orders_and_payments(spark)
    fct = G.fct_orders(orders, payments)
    items = stg_order_items(table(spark, "order_items", [
        {"order_id": 1, "variant_id": 1000, "unit_price": "10.00", "qty": 2,
         "discount": "0.100", "line_total": "18.00"},
        {"order_id": 1, "variant_id": 1001, "unit_price": "25.00", "qty": 3,
         "discount": "0.000", "line_total": "75.00"},
        {"order_id": 2, "variant_id": 2000, "unit_price": "40.00", "qty": 1,
         "discount": "0.250", "line_total": "30.00"},
        {"order_id": 99, "variant_id": 2000, "unit_price": "1.00", "qty": 1,
         "discount": "0", "line_total": "1.00"},
    ]))
    out = G.fct_order_items(items, fct)
    assert not contract_differences(out.schema, GOLD_CONTRACTS["fct_order_items"])
    rows = sorted((r.order_id, r.product_key, r.has_captured_payment, r.date_key, r.status,
                   r.currency, r.qty, r.line_total) for r in out.collect())
    assert rows == [
        (1, 1000, True, 20260901, "paid", "USD", 2, D("18.00")),
        (1, 1001, True, 20260901, "paid", "USD", 3, D("75.00")),
        (2, 2000, False, 20260902, "pending", "USD", 1, D("30.00")),
    ]


def test_empty_in_empty_out(spark):
    empty = {t: table(spark, t, []) for t in
             ("users", "shop_orders", "payments", "order_items", "product_variants",
              "products", "categories")}
    orders = G.fct_orders(stg_orders(empty["shop_orders"]), stg_payments(empty["payments"]))
    outs = [
        G.dim_customer(stg_users(empty["users"])),
        G.dim_date(stg_orders(empty["shop_orders"])),
        G.dim_product(stg_product_variants(empty["product_variants"]),
                      stg_products(empty["products"]), stg_categories(empty["categories"])),
        orders,
        G.fct_order_items(stg_order_items(empty["order_items"]), orders),
    ]
    assert all(o.isEmpty() for o in outs)
