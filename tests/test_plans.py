"""Plan properties: no Python evaluation, pruned scans, filters pushed to Parquet."""

from __future__ import annotations

import os

import pytest

from vitrine.plans import jobs

READ_ONLY_JOBS = [
    "stg_users", "stg_orders", "dim_customer", "dim_date", "dim_product", "payments_by_order",
    "fct_orders", "fct_order_items", "recognized_revenue", "paid_orders", "average_ticket",
    "units_sold", "merchandise_revenue", "sales_scorecard", "check_not_null", "check_unique",
    "check_accepted_values", "check_relationships", "check_composite_unique",
    "check_order_items_grain", "check_order_item_limits", "reconcile_order_totals",
    "reconcile_item_totals", "reconcile_captured_revenue", "check_currencies",
    "table_row_counts", "orders_by_status", "audit_inventory_ledger", "audit_line_totals",
    "audit_fulfilled_without_payment", "source_audit_report", "top_products",
    "search_products", "category_rollup",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_row_rules_push_filters(spark, folder):
    plan = _plan(jobs.check_price_nonnegative(spark, folder))
    assert "LessThan(price,0" in plan
    plan = _plan(jobs.check_shipment_chronology(spark, folder))
    assert "IsNotNull(shipped_at)" in plan and "IsNotNull(delivered_at)" in plan
    plan = _plan(jobs.audit_delivered_without_shipment(spark, folder))
    assert "EqualTo(status,delivered)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.stg_users(spark, folder))
    assert "password_hash" not in plan
    plan = _plan(jobs.units_sold(spark, folder))
    for unused in ("ship_name", "product_name", "provider_ref", "sku"):
        assert unused not in plan, unused


def test_payments_reduced_before_join(spark, folder):
    plan = jobs.fct_orders(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join LeftOuter")
    assert plan.index("Aggregate [order_id", join) > join
