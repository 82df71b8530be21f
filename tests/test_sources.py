"""Sources and sinks: credential pruning, Bronze replacement, landing days, contract publication."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import table, write_tables
from vitrine.schemas import GOLD_CONTRACTS
from vitrine.sources import landing
from vitrine.sources.bronze import bronze_load, exclude_sensitive, extract_source
from vitrine.sources.publish import ContractError, publish_table, stored_rows, try_publish_table
from vitrine.sources.tables import new_run_folder, read_table


@pytest.fixture()
def folder(spark):
    return new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")


def _users(spark):
    # Made-up accounts and credential hashes for the test.
    return [{"user_id": 1, "email": "a@example.test", "password_hash": "not-a-real-hash",
             "is_active": True, "created_at": "2024-01-01T00:00:00Z"},
            {"user_id": 1, "email": "a@example.test", "password_hash": "not-a-real-hash",
             "is_active": True, "created_at": "2024-01-01T00:00:00Z"}]


def test_credential_never_read(spark, folder):
    write_tables(spark, f"{folder}/src", {"users": _users(spark)})
    df = extract_source(spark, f"{folder}/src", "users")
    assert "password_hash" not in df.columns
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):]
    assert "password_hash" not in read_schema
    other = table(spark, "carriers", [{"carrier_id": 1}])
    assert exclude_sensitive(other, "carriers") is other


def test_bronze_replaces_rows_and_schema(spark, folder):
    src, bronze = f"{folder}/src", f"{folder}/bronze"
    write_tables(spark, src, {"users": _users(spark), "carriers": [{"carrier_id": 1, "phone": "x"}]})
    summary = {r.table_name: (r.rows_loaded, r.columns_loaded)
               for r in bronze_load(spark, src, bronze, ["users", "carriers"]).collect()}
    assert summary == {"users": (2, 10), "carriers": (1, 4)}
    # The source drops a column and loses rows: Bronze follows exactly.
    table(spark, "carriers", []).drop("phone").write.mode("overwrite").parquet(f"{src}/carriers.parquet")
    summary = {r.table_name: (r.rows_loaded, r.columns_loaded)
               for r in bronze_load(spark, src, bronze, ["carriers"]).collect()}
    assert summary == {"carriers": (0, 3)}
    assert "phone" not in read_table(spark, bronze, "carriers").columns


def test_landing_day_replacement(spark, folder):
    root = f"{folder}/landing"
    orders = table(spark, "shop_orders", [
        {"order_id": i, "status": "paid", "grand_total": "10.50",
         "ordered_at": "2026-01-01T10:00:00Z"} for i in range(5)])
    landing.write_snapshot(orders, root, "shop_orders", "2026-01-01")
    landing.write_snapshot(orders, root, "shop_orders", "2026-01-02")
    before = sorted(tuple(r) for r in landing.read_snapshot(
        spark, root, "shop_orders", "2026-01-01", "2026-01-01").collect())
    landing.write_snapshot(orders.limit(0), root, "shop_orders", "2026-01-02")
    landing.write_snapshot(orders, root, "shop_orders", "2026-01-02")
    landing.write_snapshot(orders.where("order_id < 2"), root, "shop_orders", "2026-01-03")
    landing.write_snapshot(orders.limit(0), root, "shop_orders", "2026-01-03")
    out = landing.read_snapshot(spark, root, "shop_orders", "2026-01-01", "2026-01-03")
    assert out.schema["dt"].dataType.typeName() == "string"
    assert out.schema["grand_total"].dataType.typeName() == "double"
    counts = {r.dt: r["count"] for r in out.groupBy("dt").count().collect()}
    assert counts == {"2026-01-01": 5, "2026-01-02": 5}
    after = sorted(tuple(r) for r in landing.read_snapshot(
        spark, root, "shop_orders", "2026-01-01", "2026-01-01").collect())
    assert before == after
    assert landing.read_snapshot(spark, root, "shop_orders", "2027-01-01", "2027-01-02").isEmpty()
    assert landing.read_snapshot(spark, root, "payments", "2026-01-01", "2026-01-02").isEmpty()
    plan = landing.read_snapshot(spark, root, "shop_orders", "2026-01-02", "2026-01-02")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "2026-01-02" in text
    row = plan.first()
    assert row.ordered_at is not None and isinstance(row.ordered_at, dt.datetime)


def test_landing_contract_columns():
    cols = landing.landing_schema("users").names
    assert "password_hash" not in cols and cols[0] == "user_id"
    assert "search" not in landing.landing_schema("products").names


def test_contract_refuses_without_writing(spark, folder):
    target = f"{folder}/gold/fct_orders.parquet"
    contract = GOLD_CONTRACTS["fct_orders"]
    exact = spark.createDataFrame([], contract)
    assert stored_rows(spark, target) == 0
    publish_table(spark.createDataFrame([tuple([1] + [None] * 14)], contract), target, contract)
    assert stored_rows(spark, target) == 1
    with pytest.raises(ContractError):
        publish_table(exact.drop("refunded_amount"), target, contract)
    assert not try_publish_table(exact.withColumn("x", F.lit(1)), target, contract)
    assert not try_publish_table(exact.withColumn("subtotal", F.col("subtotal").cast("double")),
                                 target, contract)
    reordered = exact.select(*reversed(exact.columns))
    assert not try_publish_table(reordered, target, contract)
    assert stored_rows(spark, target) == 1
    assert try_publish_table(exact, target, contract)
    assert stored_rows(spark, target) == 0


def test_silver_from_one_landing_day(spark, folder, data_dir):
    import os

    from vitrine.operators.silver import stg_orders, stg_products

    src = os.path.join(data_dir, "odd")
    root = f"{folder}/landing"
    for t in ("shop_orders", "products"):
        landing.write_snapshot(read_table(spark, src, t), root, t, "2026-02-01")
    landing.write_snapshot(read_table(spark, src, "shop_orders").limit(3), root, "shop_orders", "2026-02-02")
    from_landing = stg_orders(landing.read_day_as_source(spark, root, "shop_orders", "2026-02-01"))
    direct = stg_orders(read_table(spark, src, "shop_orders"))
    assert from_landing.schema == direct.schema
    assert from_landing.exceptAll(direct).isEmpty() and direct.exceptAll(from_landing).isEmpty()
    products = stg_products(landing.read_day_as_source(spark, root, "products", "2026-02-01"))
    assert products.where("search IS NOT NULL").isEmpty()


def test_database_reads_are_mapped():
    from vitrine.sources.jdbc import key_column, read_options, source_table

    assert source_table("orders") == "shop_orders" and key_column("orders") == "order_id"
    options = read_options("jdbc:made-up", "shop_orders", "public", 10, {"user": "reader"})
    assert options == {"url": "jdbc:made-up", "dbtable": "public.orders", "fetchsize": "10", "user": "reader"}


def test_database_cuts_skewed_keys_into_even_ranges():
    import duckdb

    from vitrine.sources.jdbc import bounds_query, key_ranges

    assert bounds_query("public.orders", "order_id", 4).endswith("FROM public.orders TABLESAMPLE SYSTEM (1)")
    with duckdb.connect() as con:
        # Most keys are crowded at the low end; one is far out and one is missing.
        con.execute("CREATE TABLE t AS SELECT CASE WHEN i < 7000 THEN i ELSE i * 100000 END AS k FROM range(8000) r(i) UNION ALL SELECT NULL")
        ranges = key_ranges("k", [b for b, in con.execute(bounds_query("t", "k", 8, None)).fetchall()])
        sizes = [con.execute(f"SELECT count(*) FROM t WHERE {r}").fetchone()[0] for r in ranges]
        con.execute("DELETE FROM t")
        none = con.execute(bounds_query("t", "k", 8, None)).fetchall()
    assert len(sizes) == 8 and sum(sizes) == 8001 and max(sizes) <= 1002
    assert key_ranges("k", [b for b, in none]) == ["1 = 1"]
