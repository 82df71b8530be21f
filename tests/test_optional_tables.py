"""Addresses, product images, carts and cart items: models, rules and their suite entries."""

from __future__ import annotations

import datetime as dt
import uuid

from tests.builders import table, write_tables
from tests.test_layers import _clean_shop
from vitrine.operators import rules as R
from vitrine.operators.silver import (
    stg_addresses, stg_cart_items, stg_carts, stg_product_images,
)
from vitrine.plans import layers
from vitrine.sources.tables import new_run_folder, present_tables

TS = "2026-05-01T12:00:00Z"


def test_models_keep_grain_and_convert_instants(spark):
    addresses = stg_addresses(table(spark, "addresses", [
        {"address_id": 1, "user_id": 1, "postal_code": "00000-000", "created_at": TS}]))
    assert addresses.columns[-2:] == ["created_at_utc", "updated_at_utc"]
    assert addresses.first().created_at_utc == dt.datetime(2026, 5, 1, 12, 0)
    images = stg_product_images(table(spark, "product_images", [
        {"image_id": 1, "product_id": 1, "sort_order": 0}, {"image_id": 2, "product_id": 1, "sort_order": 0},
        {"image_id": 3, "product_id": 1, "sort_order": 1}]))
    assert [tuple(r) for r in R.check_image_sort_unique(images).collect()] == [(1, 0, 2)]
    carts = stg_carts(table(spark, "carts", [{"cart_id": 1, "user_id": None, "status": "active"}]))
    assert carts.count() == 1
    items = stg_cart_items(table(spark, "cart_items", [
        {"cart_id": 1, "variant_id": 1, "qty": 0}, {"cart_id": 1, "variant_id": 1, "qty": 2},
        {"cart_id": 2, "variant_id": 1, "qty": None}]))
    assert [tuple(r) for r in R.check_cart_items_grain(items).collect()] == [(1, 1, 2)]
    assert [tuple(r) for r in R.check_cart_qty_positive(items).collect()] == [(1, 1)]


def test_suite_covers_optional_tables_when_present(spark):
    root = new_run_folder(spark, f"test-optional-{uuid.uuid4().hex[:6]}")
    shop = _clean_shop()
    shop.update({
        "addresses": [{"address_id": 1, "user_id": 1, "created_at": TS}],
        "product_images": [{"image_id": 1, "product_id": 1, "sort_order": 0, "created_at": TS}],
        # A guest cart (null user) passes the relationship check.
        "carts": [{"cart_id": 1, "user_id": None, "session_token": "tok-1", "status": "active",
                   "created_at": TS}],
        "cart_items": [{"cart_id": 1, "variant_id": 1, "qty": 1, "created_at": TS},
                       {"cart_id": 1, "variant_id": 1, "qty": 1, "created_at": TS}],
    })
    src = write_tables(spark, f"{root}/src", shop)
    assert len(present_tables(spark, src)) == 16
    report = layers.daily_refresh(spark, src, f"{root}/out")
    rows = {(r.layer, r.table_name, r.check_name): r.violations for r in report.collect()}
    assert rows[("bronze", "carts", "check_not_null:cart_id")] == 0
    assert rows[("silver", "stg_carts", "check_relationships:user_id")] == 0
    assert rows[("silver", "stg_product_images", "check_image_sort_unique")] == 0
    assert rows[("silver", "stg_cart_items", "check_cart_items_grain")] == 1
    assert {k[0] for k in rows} == {"bronze", "silver"}
