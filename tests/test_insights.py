"""Stock periods, baskets, retention, the column catalogue and row changes against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from vitrine.operators.baskets import bought_together
from vitrine.operators.catalog import column_sketches, merged_catalog
from vitrine.operators.changes import row_changes
from vitrine.operators.cube import sales_cube
from vitrine.operators.stock import stock_outs
from vitrine.plans import jobs
from vitrine.sources.tables import keep

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def walk(movements):
    """(variant, minute out, minute back, lowest balance) by walking each ledger."""
    ledgers = defaultdict(Counter)
    for variant, minute, delta in movements:
        ledgers[variant][minute] += delta
    found = []
    for variant, ledger in ledgers.items():
        balance, period = 0, None
        for minute in sorted(ledger):
            balance += ledger[minute]
            if balance <= 0:
                period = period or [variant, minute, None, 0]
                period[3] = min(period[3], balance)
            elif period:
                found.append((*period[:2], minute, period[3]))
                period = None
        if period:
            found.append(tuple(period))
    return sorted(found, key=str)


@pytest.mark.parametrize("slice_minutes", [1, 7, 100_000])
def test_stock_outs_equal_a_ledger_walk(spark, slice_minutes):
    choose = random.Random(3)
    # Variant 1 has most movements, many at the same minute.
    movements = [(1 if choose.random() < 0.7 else choose.randrange(2, 9), choose.randrange(300), choose.randrange(-4, 5)) for _ in range(900)]
    rows = [{"movement_id": i, "variant_id": v, "quantity_delta": d, "created_at": START + dt.timedelta(minutes=m)} for i, (v, m, d) in enumerate(movements)]
    rows.append({"movement_id": -1, "variant_id": None, "quantity_delta": 1, "created_at": START})
    found = stock_outs(table(spark, "inventory_movements", rows), keep("test-stock"), slice_minutes * 60_000_000).selectExpr(
        "variant_id", f"(unix_micros(out_since) div 60000000) - {int(START.timestamp()) // 60} as since",
        f"(unix_micros(back_at) div 60000000) - {int(START.timestamp()) // 60} as back", "lowest_balance").collect()
    assert sorted((tuple(r) for r in found), key=str) == walk(movements)


@pytest.mark.parametrize("chunk", [2, 64])
def test_baskets_equal_all_combinations(spark, chunk):
    choose = random.Random(8)
    orders = {k: {choose.randrange(30) for _ in range(choose.choice([1, 2, 5]))} for k in range(80)} | {80: set(range(30))}
    lines = [(k, p + 100, True) for k, products in orders.items() for p in products for _ in range(choose.choice([1, 3]))]
    lines += [(90, 100, False), (90, 101, False), (91, 999, True)]  # unpaid, and an unknown variant
    items = spark.createDataFrame(lines, "order_id long, product_key long, has_captured_payment boolean")
    variants = spark.createDataFrame([(p + 100, p) for p in range(30)] + [(500, None)], "variant_id long, product_id long")
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    alone = Counter(p for products in orders.values() for p in products)
    found = bought_together(items, variants, keep("test-baskets"), chunk).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == dict(together)
    for r in found:
        assert (r.orders_a, r.orders_b) == (alone[r.product_a], alone[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * len(orders) / (r.orders_a * r.orders_b))


def test_retention_laws(spark, data_dir):
    rows = jobs.customer_retention(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert all(r.retention == 1 for r in rows if r.month_offset == 0)
    sizes = {r.cohort_month: r.cohort_size for r in rows}
    orders = jobs.fct_orders(spark, os.path.join(data_dir, "sf0.01")).where("recognized_revenue > 0 and date_key is not null")
    customers = orders.join(jobs.dim_customer(spark, os.path.join(data_dir, "sf0.01")), "customer_key", "left_semi")
    assert sum(sizes.values()) == customers.select("customer_key").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_is_near_the_true_counts(spark, data_dir, scale):
    import duckdb

    folder = os.path.join(data_dir, scale)
    found = jobs.data_catalog(spark, folder).collect()
    assert len({r.table_name for r in found}) == 16
    assert ("users", "password_hash") not in {(r.table_name, r.column_name) for r in found}
    with duckdb.connect() as con:
        for r in found:
            rows, known, distinct = con.execute(
                f"SELECT count(*), count({r.column_name}), count(DISTINCT {r.column_name}) FROM '{folder}/{r.table_name}.parquet'").fetchone()
            assert (r.row_count, r.null_count) == (rows, rows - known)
            assert abs(r.distinct_count - distinct) <= 0.05 * distinct


def test_catalog_of_parts_merges(spark):
    schema = "a string, b decimal(4,3), c boolean"
    parts = [[("", None, True), (" ", None, True)], [("A", None, None), ("a", None, False), ("", None, None)], []]
    sketches = [column_sketches(spark.createDataFrame(p, schema), "t") for p in parts]
    merged = {r.column_name: r[2:] for r in merged_catalog(sketches[0].union(sketches[1]).union(sketches[2])).collect()}
    assert merged == {"a": ("string", 5, 0, 4), "b": ("decimal(4,3)", 5, 5, 0), "c": ("boolean", 5, 2, 2)}
    assert [r[3:] for r in merged_catalog(sketches[2]).collect()] == [(0, 0, 0)] * 3


def test_row_changes_swap_with_the_days(spark):
    schema = "id long, a string, b double"
    before = spark.createDataFrame([(1, "x", 1.0), (2, None, 1.0), (3, "x", None), (4, "same", None), (5, "gone", 1.0), (6, "A", 2.0)], schema)
    after = spark.createDataFrame([(1, "x ", 2.0), (2, "", 1.0), (3, None, None), (4, "same", None), (6, "A", 2.0), (7, None, None)], schema)
    changed = {(1, "changed", ("a", "b")), (2, "changed", ("a",)), (3, "changed", ("a",))}

    def found(one, other):
        return {(r.id, r.change, r.changed_columns and tuple(r.changed_columns)) for r in row_changes(one, other, "id").collect()}

    assert found(before, after) == changed | {(5, "removed", None), (7, "added", None)}
    assert found(after, before) == changed | {(5, "added", None), (7, "removed", None)}
    assert found(before, before) == set()


def test_cube_deals_rows_out_before_it_adds_them_up(spark):
    lines = spark.createDataFrame(
        [(1, 10, 7, 20260105, "BRL", 2, 5.0, True), (1, 11, 7, 20260105, "BRL", 1, 3.0, True), (2, 10, 7, 20260210, "BRL", 1, 4.0, True),
         (3, 10, None, 20260210, "BRL", 1, 1.0, True), (4, 10, 8, 20260210, "BRL", 9, 9.0, False)],
        "order_id long, product_key long, customer_key long, date_key int, currency string, qty int, line_total double, has_captured_payment boolean",
    ).withColumn("line_total", F.col("line_total").cast("decimal(12,2)"))
    products = spark.createDataFrame([(10, 1), (11, 2)], "product_key long, category_id long")
    orders = spark.createDataFrame([(1, "BR"), (2, "BR"), (3, None), (4, "BR")], "order_id long, ship_country_code string")
    cube = sales_cube(lines, products, orders)
    total = cube.where("detail = 'total'").first()
    assert (total.orders, total.customers, total.units, float(total.merchandise_revenue)) == (3, 1, 5, 13.0)
    found = {r.category_id: (r.orders, r.customers, r.units) for r in cube.where("detail = 'category_id'").collect()}
    assert found == {1: (3, 1, 4), 2: (1, 1, 1)}
    # The step that takes the rows of all selections passes them on instead of holding them.
    steps = [line.strip(" :+-") for line in cube._jdf.queryExecution().sparkPlan().toString().splitlines()]
    at = next(k for k, step in enumerate(steps) if step.startswith("Generate"))
    above = next(step for step in reversed(steps[:at]) if not step.startswith("Project"))
    assert above.startswith("Exchange"), above
