"""The gated refresh: a failing layer stops later ones and leaves published Gold unchanged."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import table, write_tables
from vitrine.operators.silver import SILVER_BY_SOURCE
from vitrine.plans import jobs, layers, suite
from vitrine.plans.models import silver_views
from vitrine.schemas import CORE_SOURCE_TABLES
from vitrine.sources.tables import new_run_folder, present_tables


def _clean_shop() -> dict[str, list[dict]]:
    ts = "2026-05-01T12:00:00Z"
    return {
        "users": [{"user_id": 1, "is_active": True, "created_at": ts}],
        "categories": [{"category_id": 1, "name": "Root", "slug": "root", "created_at": ts}],
        "products": [{"product_id": 1, "category_id": 1, "name": "Lamp", "slug": "lamp",
                      "is_active": True, "created_at": ts}],
        "product_variants": [{"variant_id": 1, "product_id": 1, "sku": "L-1", "name": "Red",
                              "price": "10.00", "currency": "USD", "is_active": True,
                              "created_at": ts}],
        "inventory": [{"variant_id": 1, "quantity_on_hand": 5, "quantity_reserved": 0,
                       "updated_at": ts}],
        "carriers": [{"carrier_id": 1, "name": "Post", "created_at": ts}],
        "shop_orders": [{"order_id": 1, "user_id": 1, "order_number": "SO-1", "status": "paid",
                         "currency": "USD", "subtotal": "20.00", "discount_total": "0.00",
                         "shipping_total": "5.00", "grand_total": "25.00", "ordered_at": ts,
                         "created_at": ts, "updated_at": ts}],
        "order_items": [{"order_id": 1, "variant_id": 1, "sku": "L-1", "unit_price": "10.00",
                         "qty": 2, "discount": "0.000", "line_total": "20.00"}],
        "payments": [{"payment_id": 1, "order_id": 1, "amount": "25.00", "currency": "USD",
                      "provider": "card", "status": "captured", "created_at": ts}],
        "shipments": [{"shipment_id": 1, "order_id": 1, "carrier_id": 1, "created_at": ts}],
        "order_status_history": [{"history_id": 1, "order_id": 1, "status": "paid", "changed_at": ts}],
        "inventory_movements": [
            {"movement_id": 1, "variant_id": 1, "quantity_delta": 7, "reason": "restock", "created_at": ts},
            {"movement_id": 2, "variant_id": 1, "quantity_delta": -2, "reason": "sale", "order_id": 1,
             "created_at": ts}],
    }


@pytest.fixture()
def root(spark):
    return new_run_folder(spark, f"test-layers-{uuid.uuid4().hex[:6]}")


def test_clean_refresh_publishes_gold_and_faulty_silver_keeps_it(spark, root):
    shop = _clean_shop()
    src = write_tables(spark, f"{root}/src", shop)
    report = layers.daily_refresh(spark, src, f"{root}/out")
    assert {r.layer for r in report.collect()} == {"bronze", "silver", "gold"}
    assert report.where("violations > 0").isEmpty()
    first_run = layers.published_run(spark, f"{root}/out/gold")
    assert first_run is not None
    gold = layers.read_gold(spark, f"{root}/out/gold")
    assert gold["fct_orders"].count() == 1 and gold["fct_order_items"].count() == 1

    # A negative price fails a Silver rule: Gold must not be rebuilt.
    shop["product_variants"][0]["price"] = "-1.00"
    write_tables(spark, src, {"product_variants": shop["product_variants"]})
    report = layers.daily_refresh(spark, src, f"{root}/out")
    assert {r.layer for r in report.collect()} == {"bronze", "silver"}
    failed = {(r.table_name, r.check_name) for r in report.where("violations > 0").collect()}
    assert failed == {("stg_product_variants", "check_price_nonnegative")}
    assert layers.published_run(spark, f"{root}/out/gold") == first_run


def test_failing_gold_check_is_not_published(spark, root):
    shop = _clean_shop()
    shop["shop_orders"][0]["grand_total"] = "26.00"
    src = write_tables(spark, f"{root}/src", shop)
    views = silver_views(spark, src)
    report = layers.gold_build(spark, views, f"{root}/gold")
    failed = {r.check_name for r in report.where("violations > 0").collect()}
    assert failed == {"reconcile_order_totals"}
    assert layers.read_gold(spark, f"{root}/gold") is None


def test_resume_reads_only_stored_layers(spark, root):
    src = write_tables(spark, f"{root}/src", _clean_shop())
    layers.daily_refresh(spark, src, f"{root}/out")
    # The sources disappear; resuming must still work from Bronze.
    gold_only = layers.resume_refresh(spark, f"{root}/out", "gold")
    assert {r.layer for r in gold_only.collect()} == {"gold"}
    both = layers.resume_refresh(spark, f"{root}/out", "silver")
    assert {r.layer for r in both.collect()} == {"silver", "gold"}
    with pytest.raises(ValueError):
        layers.resume_refresh(spark, f"{root}/out", "bronze")


def test_refresh_on_test_tables_stops_after_silver(spark, data_dir, root):
    source = os.path.join(data_dir, "sf0.001")
    report = layers.daily_refresh(spark, source, root)
    rows = report.collect()
    assert {r.layer for r in rows} == {"bronze", "silver"}
    assert {r.table_name for r in rows if r.layer == "bronze"} == set(present_tables(spark, source))
    assert any(r.violations > 0 for r in rows if r.layer == "silver")


def test_silver_counts_equal_check_queries(spark, data_dir):
    """Each Silver count equals the row count of the check's own query."""
    from vitrine.operators import checks as Q

    folder = os.path.join(data_dir, "odd")
    views = silver_views(spark, folder)
    checks = suite.silver_checks(list(views))
    report = {(r.table_name, r.check_name): r.violations
              for r in suite.count_violations(spark, checks, views).collect()}
    for c in checks:
        df = views[c.table]
        if c.kind == "not_null":
            expected = Q.check_not_null(df, c.column).count()
        elif c.kind == "unique":
            expected = Q.check_unique(df, c.column).count()
        elif c.kind == "accepted":
            expected = Q.check_accepted_values(df, c.column, c.values).count()
        elif c.kind == "relationship":
            expected = Q.check_relationships(df, c.column, views[c.parent], c.parent_field).count()
        elif c.kind == "grain":
            expected = Q.check_grain(df, c.columns).count()
        else:
            expected = df.where(F.expr(c.predicate)).count()
        assert report[(c.table, c.name)] == expected, c.name


def test_rerun_consistency_is_empty(spark, data_dir, root):
    views = silver_views(spark, os.path.join(data_dir, "sf0.001"))
    assert layers.rerun_consistency(spark, views, root).isEmpty()


def test_empty_sources_give_empty_layers(spark, root):
    src = write_tables(spark, f"{root}/src", {t: [] for t in CORE_SOURCE_TABLES})
    report = layers.refresh(spark, src, f"{root}/out")
    assert {r.layer for r in report.collect()} == {"bronze", "silver", "gold"}
    assert report.where("violations > 0").isEmpty()
    gold = layers.read_gold(spark, f"{root}/out/gold")
    assert all(df.isEmpty() for df in gold.values())
    again = layers.refresh(spark, None, f"{root}/out", ("gold",))
    assert {r.layer for r in again.collect()} == {"gold"}
    with pytest.raises(ValueError):
        layers.refresh(spark, None, f"{root}/out", ("bronze", "gold"))


def test_declared_suite_agrees_with_layer_reports(spark, data_dir, root):
    from vitrine.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    declared = {(r.layer, r.table_name, r.check_name): r.violations
                for r in jobs.declared_check_suite(spark, folder).collect()}
    refreshed = {(r.layer, r.table_name, r.check_name): r.violations
                 for r in layers.daily_refresh(spark, folder, root).collect()}
    gold = {("gold", r.table_name, r.check_name): r.violations
            for r in layers.gold_build(spark, silver_views(spark, folder), f"{root}/gold2").collect()}
    assert len(declared) == 145
    for key, n in {**refreshed, **gold}.items():
        if key in declared:
            assert declared[key] == n, key
    generic_prefixes = ("check_not_null", "check_unique", "check_accepted_values",
                        "check_relationships", "check_composite_unique")
    layered = {k for k in {**refreshed, **gold} if k[2].startswith(generic_prefixes)}
    assert layered == set(declared)


def test_silver_stays_readable_when_bronze_fails(spark, root):
    shop = _clean_shop()
    src = write_tables(spark, f"{root}/src", shop)
    layers.refresh(spark, src, f"{root}/out")
    users = sorted(tuple(r) for r in spark.table("stg_users").collect())
    shop["users"][0]["user_id"] = None
    write_tables(spark, src, {"users": shop["users"]})
    with pytest.raises(layers.LayerFailed) as failure:
        layers.refresh(spark, src, f"{root}/out", raise_on_failure=True)
    assert {r.layer for r in failure.value.report.collect()} == {"bronze"}
    assert sorted(tuple(r) for r in spark.table("stg_users").collect()) == users
    assert {r.layer for r in layers.resume_refresh(spark, f"{root}/out", "silver").collect()} == {"silver", "gold"}


def test_failed_silver_and_gold_signal_too(spark, root):
    for table, column, value, layer in (("product_variants", "price", "-1.00", "silver"), ("shop_orders", "grand_total", "26.00", "gold")):
        shop = _clean_shop()
        shop[table][0][column] = value
        src = write_tables(spark, f"{root}/{layer}", shop)
        with pytest.raises(layers.LayerFailed, match=layer):
            layers.refresh(spark, src, f"{root}/{layer}-out", raise_on_failure=True)


def test_refresh_from_extracted_tables(spark, root):
    """Tables as an extraction returns them need no source folder."""
    extracted = {name: table(spark, name, rows) for name, rows in _clean_shop().items()}
    report = layers.refresh(spark, extracted, f"{root}/out", raise_on_failure=True)
    assert {r.layer for r in report.collect()} == {"bronze", "silver", "gold"}
    assert "password_hash" not in spark.read.parquet(f"{layers.stored_bronze(spark, f'{root}/out/bronze')}/users.parquet").columns
    assert layers.read_gold(spark, f"{root}/out/gold")["fct_orders"].count() == 1


def test_reports_of_the_layer_jobs_are_complete(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    gold = jobs.gold_build(spark, folder).collect()
    assert len(gold) == 59
    assert {"check_composite_unique", "audit_pii_columns"} <= {r.check_name for r in gold}
    silver = jobs.silver_build(spark, folder).collect()
    assert {r.table_name for r in silver} == {SILVER_BY_SOURCE[t] for t in CORE_SOURCE_TABLES}
    loaded = jobs.bronze_load_job(spark, folder).collect()
    assert sorted(r.table_name for r in loaded) == sorted(CORE_SOURCE_TABLES)


def test_single_layers_signal_violations(spark, root):
    shop = _clean_shop()
    shop["payments"][0]["amount"] = "-1.00"
    src = write_tables(spark, f"{root}/src", shop)
    with pytest.raises(layers.LayerFailed, match="silver.check_payment_nonnegative"):
        layers.silver_build(spark, src, raise_on_failure=True)
    with pytest.raises(layers.LayerFailed, match="gold.reconcile_captured_revenue|gold"):
        shop["shop_orders"][0]["grand_total"] = "1.00"
        layers.gold_build(spark, silver_views(spark, write_tables(spark, f"{root}/src2", shop)), f"{root}/gold", raise_on_failure=True)
    assert layers.published_run(spark, f"{root}/gold") is None


def test_checks_name_missing_parents():
    with pytest.raises(ValueError, match="stg_carts"):
        suite.silver_checks(["stg_cart_items", "stg_product_variants", "stg_products", "stg_categories"])
