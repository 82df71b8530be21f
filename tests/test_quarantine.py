"""Quarantine: accepted rows pass every check, and no row is lost."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.test_layers import _clean_shop
from vitrine.operators.quarantine import ROUTED, failed_checks
from vitrine.operators.silver import SILVER_BY_SOURCE, SILVER_MODELS, conform
from vitrine.plans import suite
from vitrine.plans.models import silver_subset
from vitrine.plans.quarantine import quarantine_orders, read_routed
from vitrine.sources.tables import new_run_folder, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accepted_rows_pass_and_none_is_lost(spark, data_dir, scale):
    source, target = os.path.join(data_dir, scale), new_run_folder(spark, "test-quarantine")
    quarantine_orders(spark, source, target)
    silver = silver_subset(spark, source, "stg_users", "stg_product_variants", "stg_carriers")
    for name in ROUTED:
        rows = read_table(spark, source, name)
        accepted, set_aside = (read_routed(spark, target, name, source, q) for q in (False, True))
        assert accepted.schema == rows.schema
        together = accepted.unionByName(set_aside)
        assert together.exceptAll(rows).isEmpty() and rows.exceptAll(together).isEmpty()
        silver[SILVER_BY_SOURCE[name]] = conform(accepted, SILVER_MODELS[SILVER_BY_SOURCE[name]])
    assert failed_checks(silver, suite.ORDER_STATUSES, suite.PAYMENT_STATUSES, suite.PAYMENT_PROVIDERS).isEmpty()
    orders = read_routed(spark, target, "shop_orders", source)
    facts = read_table(spark, f"{target}/gold", "fct_orders")
    assert orders.count() == facts.count() > 0
    assert read_table(spark, f"{target}/gold", "fct_order_items").count() == read_routed(spark, target, "order_items", source).count()


def test_one_bad_row_takes_the_whole_order_along(spark):
    shop = _clean_shop()
    order, line, payment = shop["shop_orders"][0], shop["order_items"][0], shop["payments"][0]
    shop["shop_orders"] += [{**order, "order_id": k, "order_number": f"SO-{k}"} for k in (2, 3, 4)]
    shop["shop_orders"][3]["order_number"] = "SO-1"  # shared with order 1
    shop["order_items"] += [{**line, "order_id": 2}, {**line, "order_id": 3}, {**line, "order_id": 4}]
    shop["payments"] += [{**payment, "payment_id": 2, "order_id": 2, "amount": "-1.00", "currency": "usd"},
                         {**payment, "payment_id": 3, "order_id": None}, {**payment, "payment_id": 4, "order_id": 99}]
    source = write_tables(spark, new_run_folder(spark, "test-shop"), shop)
    target = new_run_folder(spark, "test-quarantine")
    found = sorted(tuple(r) for r in quarantine_orders(spark, source, target).collect())
    assert found == [(1, "check_unique"), (2, "check_currencies"), (2, "check_payment_nonnegative"), (4, "check_unique")]
    kept = {name: sorted(r[0] or 0 for r in read_routed(spark, target, name, source).select(F.col("order_id")).collect()) for name in ROUTED}
    assert kept == {"shop_orders": [3], "order_items": [3], "payments": [], "shipments": []}
