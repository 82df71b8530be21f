"""Checks, rules and reconciliations on clean and deliberately faulty rows."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import table
from vitrine.operators import checks as Q
from vitrine.operators import reconcile as X
from vitrine.operators import rules as R
from vitrine.operators.privacy import audit_pii_columns
from vitrine.operators.silver import (
    stg_inventory, stg_inventory_movements, stg_order_items, stg_orders, stg_payments,
    stg_product_variants, stg_shipments,
)
from vitrine.schemas import GOLD_CONTRACTS

D = Decimal


def _orders(spark, rows):
    return stg_orders(table(spark, "shop_orders", rows))


def test_generic_checks(spark):
    orders = _orders(spark, [
        {"order_id": 1, "order_number": "A", "status": "paid", "user_id": 1},
        {"order_id": 2, "order_number": "A", "status": "Shipped", "user_id": 9},
        {"order_id": 3, "order_number": None, "status": None, "user_id": None},
        {"order_id": 4, "order_number": " A", "status": "unknown", "user_id": 1},
        {"order_id": 4, "order_number": "", "status": "unknown", "user_id": 9},
    ])
    users = table(spark, "users", [{"user_id": 1}])
    assert [r.order_id for r in Q.check_not_null(orders, "order_number", ["order_id"]).collect()] == [3]
    assert [tuple(r) for r in Q.check_unique(orders, "order_number").collect()] == [("A", 2)]
    assert sorted(tuple(r) for r in Q.check_accepted_values(
        orders, "status", ("pending", "paid")).collect()) == [("Shipped", 1), ("unknown", 2)]
    assert sorted(tuple(r) for r in Q.check_relationships(
        orders, "user_id", users, "user_id", ["order_id", "user_id"]).collect()) == [(2, 9), (4, 9)]
    assert sorted(tuple(r) for r in Q.check_composite_unique(
        orders, ("order_id", "user_id")).collect()) == []
    assert sorted(tuple(r) for r in Q.check_composite_unique(
        orders, ("order_id",)).collect()) == [(4, 2)]


def test_self_relationship(spark):
    cats = table(spark, "categories", [
        {"category_id": 1, "parent_category_id": None}, {"category_id": 2, "parent_category_id": 1},
        {"category_id": 3, "parent_category_id": 77},
    ])
    out = Q.check_relationships(cats, "parent_category_id", cats, "category_id", ["category_id"])
    assert [r.category_id for r in out.collect()] == [3]


def test_row_rules(spark):
    items = stg_order_items(table(spark, "order_items", [
        {"order_id": 1, "variant_id": 1, "qty": 1, "unit_price": 1, "line_total": 1, "discount": 0},
        {"order_id": 1, "variant_id": 1, "qty": 0, "unit_price": 1, "line_total": 1, "discount": 1},
        {"order_id": 2, "variant_id": 2, "qty": 1, "unit_price": 1, "line_total": 1, "discount": "1.5"},
        {"order_id": 3, "variant_id": 3, "qty": None, "unit_price": None, "line_total": None, "discount": None},
        {"order_id": None, "variant_id": None, "qty": 1, "unit_price": 1, "line_total": 1, "discount": 0},
        {"order_id": None, "variant_id": None, "qty": 1, "unit_price": 1, "line_total": 1, "discount": 0},
    ]))
    assert sorted(tuple(r) for r in R.check_order_item_limits(items).collect()) == [(1, 1), (2, 2)]
    grains = sorted((tuple(r) for r in R.check_order_items_grain(items).collect()), key=str)
    assert grains == [(1, 1, 2), (None, None, 2)]
    inv = stg_inventory(table(spark, "inventory", [
        {"variant_id": 1, "quantity_on_hand": -1, "quantity_reserved": 0},
        {"variant_id": 2, "quantity_on_hand": 0, "quantity_reserved": None},
        {"variant_id": 3, "quantity_on_hand": None, "quantity_reserved": -2},
    ]))
    assert sorted(r.variant_id for r in R.check_inventory_nonnegative(inv).collect()) == [1, 3]
    mv = stg_inventory_movements(table(spark, "inventory_movements", [
        {"movement_id": 1, "quantity_delta": 0}, {"movement_id": 1, "quantity_delta": 0},
        {"movement_id": 2, "quantity_delta": None}, {"movement_id": 3, "quantity_delta": -1},
    ]))
    assert [r.movement_id for r in R.check_movement_nonzero(mv).collect()] == [1, 1]
    orders = _orders(spark, [{"order_id": 1, "shipping_total": "-1.00"},
                             {"order_id": 2, "subtotal": 0, "grand_total": 0}])
    assert [r.order_id for r in R.check_order_values_nonnegative(orders).collect()] == [1]
    pays = stg_payments(table(spark, "payments", [{"payment_id": 1, "amount": "-0.01"},
                                                  {"payment_id": 2, "amount": "0.00"}]))
    assert [r.payment_id for r in R.check_payment_nonnegative(pays).collect()] == [1]
    variants = stg_product_variants(table(spark, "product_variants", [
        {"variant_id": 1, "price": -1}, {"variant_id": 2, "price": None}]))
    assert [r.variant_id for r in R.check_price_nonnegative(variants).collect()] == [1]
    ships = stg_shipments(table(spark, "shipments", [
        {"shipment_id": 1, "shipped_at": "2026-01-02T00:00:00Z", "delivered_at": "2026-01-01T23:59:59Z"},
        {"shipment_id": 2, "shipped_at": "2026-01-02T00:00:00Z", "delivered_at": "2026-01-02T00:00:00Z"},
        {"shipment_id": 3, "shipped_at": None, "delivered_at": "2026-01-01T00:00:00Z"},
    ]))
    assert [r.shipment_id for r in R.check_shipment_chronology(ships).collect()] == [1]


def _fct(spark, rows):
    schema = GOLD_CONTRACTS["fct_orders"]
    full = []
    for r in rows:
        full.append(tuple(
            D(str(r[f.name])) if f.name in r and f.dataType.typeName() == "decimal" and r[f.name] is not None
            else r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_reconcile_order_totals(spark):
    good = [{"order_id": 1, "subtotal": 100, "discount_total": 10, "shipping_total": 5, "grand_total": 95},
            {"order_id": 2, "subtotal": "50.25", "discount_total": "0.25", "shipping_total": 0, "grand_total": 50}]
    assert X.reconcile_order_totals(_fct(spark, good)).isEmpty()
    bad = good[:1] + [dict(good[1], grand_total="50.01")]
    assert [r.order_id for r in X.reconcile_order_totals(_fct(spark, bad)).collect()] == [2]


def _items(spark, rows):
    schema = GOLD_CONTRACTS["fct_order_items"]
    return spark.createDataFrame(
        [tuple(D(r["line_total"]) if f.name == "line_total" else r.get(f.name) for f in schema.fields)
         for r in rows], schema)


def test_reconcile_item_totals(spark):
    orders = _fct(spark, [{"order_id": 1, "subtotal": 100, "discount_total": 10},
                          {"order_id": 2, "subtotal": 50, "discount_total": 0},
                          {"order_id": 3, "subtotal": 10, "discount_total": 0}])
    lines = [{"order_id": 1, "line_total": "30"}, {"order_id": 1, "line_total": "60"},
             {"order_id": 2, "line_total": "20"}, {"order_id": 2, "line_total": "29.99"},
             {"order_id": 3, "line_total": "5.01"}, {"order_id": 3, "line_total": "5.01"}]
    assert X.reconcile_item_totals(orders, _items(spark, lines)).isEmpty()
    lines[3] = {"order_id": 2, "line_total": "29.97"}
    assert [r.order_id for r in X.reconcile_item_totals(orders, _items(spark, lines)).collect()] == [2]


def _payments(spark, rows):
    return stg_payments(table(spark, "payments", rows))


def test_reconcile_captured_revenue(spark):
    gold = _fct(spark, [{"order_id": 1, "currency": "USD", "recognized_revenue": 100},
                        {"order_id": 2, "currency": "USD", "recognized_revenue": 40},
                        {"order_id": 3, "currency": "EUR", "recognized_revenue": 70},
                        {"order_id": 4, "currency": None, "recognized_revenue": 5}])
    same = _payments(spark, [
        {"payment_id": 1, "currency": "USD", "amount": 100, "status": "captured"},
        {"payment_id": 2, "currency": "USD", "amount": 40, "status": "captured"},
        {"payment_id": 3, "currency": "EUR", "amount": 70, "status": "captured"},
        {"payment_id": 4, "currency": "USD", "amount": 30, "status": "failed"},
        {"payment_id": 5, "currency": None, "amount": 9, "status": "captured"}])
    assert X.reconcile_captured_revenue(gold, same).isEmpty()
    refunded = _payments(spark, [
        {"payment_id": 1, "currency": "USD", "amount": 100, "status": "captured"},
        {"payment_id": 2, "currency": "USD", "amount": 40, "status": "refunded"},
        {"payment_id": 3, "currency": "EUR", "amount": 70, "status": "captured"}])
    assert [r.currency for r in X.reconcile_captured_revenue(gold, refunded).collect()] == ["USD"]
    huge = _fct(spark, [{"order_id": 1, "currency": "BRL", "recognized_revenue": "10000000000.00"}])
    out = X.reconcile_captured_revenue(huge, _payments(spark, []))
    assert [r.currency for r in out.collect()] == ["BRL"]


def test_check_currencies(spark):
    orders = _fct(spark, [{"order_id": 1, "currency": "USD"}, {"order_id": 2, "currency": "EUR"},
                          {"order_id": 3, "currency": None}, {"order_id": 4, "currency": "USD\n"}])
    items = _items(spark, [{"order_id": 1, "currency": "EUR", "line_total": "1"},
                           {"order_id": 2, "currency": "EUR", "line_total": "1"},
                           {"order_id": 3, "currency": "usd", "line_total": "1"}])
    pays = _payments(spark, [
        {"payment_id": 100, "order_id": 1, "currency": "USD", "amount": 1, "status": "captured"},
        {"payment_id": 200, "order_id": 2, "currency": "USD", "amount": 1, "status": "captured"},
        {"payment_id": 300, "order_id": 3, "currency": "EURO", "amount": 1, "status": "captured"}])
    got = sorted(tuple(r) for r in X.check_currencies(orders, items, pays).collect())
    assert got == sorted([
        ("invalid_currency_code", "fct_orders", "3", None),
        ("invalid_currency_code", "fct_orders", "4", "USD\n"),
        ("invalid_currency_code", "fct_order_items", "3", "usd"),
        ("invalid_currency_code", "stg_payments", "300", "EURO"),
        ("item_order_currency_mismatch", "fct_order_items", "1", "EUR"),
        ("payment_order_currency_mismatch", "stg_payments", "200", "USD"),
    ])


def _columns(spark, table_name, names):
    return spark.createDataFrame([(table_name, n) for n in names], "table_name string, column_name string")


def test_pii_audit(spark):
    clean = _columns(spark, "gold_t", ["FULL_DATE", "CUSTOMER_KEY", "PRODUCT_NAME", "VARIANT_NAME",
                                       "CATEGORY_NAME", "ORDER_NUMBER", "PRODUCT_KEY", "ship_city",
                                       "ship_line1", "month_name"])
    assert audit_pii_columns(clean).isEmpty()
    dirty = _columns(spark, "gold_t", ["CUSTOMER_EMAIL", "FULL_NAME", "PASSWORD_HASH", "PHONE_NUMBER",
                                       "STREET_ADDRESS", "email_address", "street_name", "username",
                                       "e_mail", "zip_code", "mobile", "ship_postal_code"])
    got = {r.column_name: r.pii_type for r in audit_pii_columns(dirty).collect()}
    assert got == {"customer_email": "email", "full_name": "name", "password_hash": "password_hash",
                   "phone_number": "phone", "street_address": "address", "email_address": "email",
                   "street_name": "name", "username": "name", "e_mail": "email",
                   "zip_code": "address", "mobile": "phone", "ship_postal_code": "address"}


def test_pii_audit_of_one_schema(spark):
    cols = spark.createDataFrame(
        [("SILVER", "stg_users", "EMAIL"), ("SILVER", "stg_users", "PHONE"),
         ("BRONZE", "users", "PASSWORD_HASH"), ("GOLD", "dim_customer", "CUSTOMER_KEY")],
        "table_schema string, table_name string, column_name string")
    assert audit_pii_columns(cols, "gold").isEmpty()
    assert {r.pii_type for r in audit_pii_columns(cols, "Silver").collect()} == {"email", "phone"}
