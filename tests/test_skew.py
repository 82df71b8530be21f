"""A hot key (one order with a third of all lines) is split, and no line is lost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.operators import gold as G

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_hot_order_is_split_in_line_fact(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        lines = spark.range(n).select(
            # A third of all lines belong to order 0; the rest spread over 1000 orders.
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 1000 + 1).alias("order_id"),
            (F.col("id") % 50).alias("variant_id"),
            F.lit(None).cast("string").alias("product_name"),
            F.lit("SKU").alias("sku"),
            F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("unit_price"),
            F.lit(1).alias("qty"),
            F.lit(Decimal("0")).cast("decimal(4,3)").alias("discount"),
            F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("line_total"),
        )
        orders = spark.range(0, 1001).select(
            F.col("id").alias("order_id"), F.lit(20260101).cast("bigint").alias("date_key"),
            F.lit(1).cast("bigint").alias("customer_key"), F.lit("paid").alias("status"),
            F.lit("USD").alias("currency"), F.lit(1).cast("bigint").alias("captured_payment_count"),
        )
        fact = G.fct_order_items(lines, orders)
        totals = fact.groupBy((F.col("order_id") == 0).alias("hot")).count().collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
        fact.collect()
        final = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert {r.hot: r["count"] for r in totals} == {True: n // 3, False: n - n // 3}
    assert "SortMergeJoin" in plan
    assert "skew=true" in final
