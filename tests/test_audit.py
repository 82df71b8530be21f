"""Source audits on built rows, including the split-payment case."""

from __future__ import annotations

from tests.builders import table
from vitrine.operators import audit as A


def test_fulfilled_without_payment(spark):
    orders = table(spark, "shop_orders", [
        {"order_id": 1, "status": "paid", "grand_total": 100},
        {"order_id": 2, "status": "delivered", "grand_total": 100},
        {"order_id": 3, "status": "pending", "grand_total": 100},
        {"order_id": 4, "status": "shipped", "grand_total": None},
        {"order_id": 5, "status": "processing", "grand_total": 50},
    ])
    payments = table(spark, "payments", [
        {"payment_id": 1, "order_id": 1, "amount": 100, "status": "captured", "currency": "EUR"},
        {"payment_id": 2, "order_id": 2, "amount": 40, "status": "captured"},
        {"payment_id": 3, "order_id": 2, "amount": 60, "status": "captured"},
        {"payment_id": 4, "order_id": 5, "amount": 50, "status": "authorized"},
    ])
    got = sorted(r.order_id for r in A.audit_fulfilled_without_payment(orders, payments).collect())
    assert got == [2, 4, 5]


def test_ledger_and_lines_and_shipments(spark):
    inventory = table(spark, "inventory", [
        {"variant_id": 1, "quantity_on_hand": 5}, {"variant_id": 2, "quantity_on_hand": 0},
        {"variant_id": 3, "quantity_on_hand": 1}, {"variant_id": 4, "quantity_on_hand": None}])
    moves = table(spark, "inventory_movements", [
        {"movement_id": 1, "variant_id": 1, "quantity_delta": 7},
        {"movement_id": 2, "variant_id": 1, "quantity_delta": -2},
        {"movement_id": 3, "variant_id": 9, "quantity_delta": 4}])
    got = sorted(tuple(r) for r in A.audit_inventory_ledger(inventory, moves).collect())
    assert got == [(3, 1, 0)]
    orders = table(spark, "shop_orders", [
        {"order_id": 1, "status": "delivered"}, {"order_id": 2, "status": "delivered"},
        {"order_id": 3, "status": "shipped"}])
    ships = table(spark, "shipments", [{"shipment_id": 1, "order_id": 1, "shipped_at": None}])
    assert [r.order_id for r in A.audit_delivered_without_shipment(orders, ships).collect()] == [2]
    items = table(spark, "order_items", [{"order_id": 1, "variant_id": 1}])
    assert sorted(r.order_id for r in A.audit_orders_without_lines(orders, items).collect()) == [2, 3]


def test_top_products_breaks_ties_by_name(spark):
    items = table(spark, "order_items", [
        {"order_id": 1, "variant_id": 1, "line_total": 10}, {"order_id": 1, "variant_id": 2, "line_total": 10},
        {"order_id": 2, "variant_id": 3, "line_total": 5}, {"order_id": 3, "variant_id": 4, "line_total": 30}])
    variants = table(spark, "product_variants", [
        {"variant_id": 1, "product_id": 1}, {"variant_id": 2, "product_id": 2},
        {"variant_id": 3, "product_id": 3}])
    products = table(spark, "products", [
        {"product_id": 1, "name": "Beta"}, {"product_id": 2, "name": "Alpha"},
        {"product_id": 3, "name": "Beta"}])
    got = [tuple(r) for r in A.top_products(items, variants, products, k=2).collect()]
    assert [g[0] for g in got] == ["Beta", "Alpha"] and str(got[0][1]) == "15.00"


def test_delivered_without_shipment_by_join(spark):
    """Any shipment counts, shipped or not; repeated ones change nothing."""
    orders = table(spark, "shop_orders", [{"order_id": k, "status": s} for k, s in enumerate(["delivered", "delivered", "Delivered", "paid", None])])
    shipments = table(spark, "shipments", [{"shipment_id": 1, "order_id": 0}, {"shipment_id": 2, "order_id": 0}, {"shipment_id": 3, "order_id": None}])
    assert [r.order_id for r in A.audit_delivered_without_shipment(orders, shipments).collect()] == [1]
