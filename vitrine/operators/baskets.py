"""Products bought in the same order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that are paired within one row.
CHUNK = 64


def bought_together(fct_order_items: DataFrame, product_variants: DataFrame, store: Callable[[DataFrame], DataFrame],
                    chunk: int = CHUNK) -> DataFrame:
    """Orders shared by each pair of products, with each product's own orders and the lift.

    Only lines with a captured payment and a known variant count.  An order's products
    are dealt to chunks, and each pair of its chunks gives its pairs of products in a row
    of its own.  So a very large order spreads over many tasks, and pairs are counted
    where they arise, before they are shuffled.  ``store`` writes an intermediate table
    and reads it back.
    """
    lines = fct_order_items.where("has_captured_payment").select("order_id", F.col("product_key").alias("variant_id")).distinct()
    products = product_variants.where("product_id is not null").select("variant_id", "product_id").distinct()
    baskets = store(lines.join(products, "variant_id").select("order_id", "product_id").distinct())

    wide = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > chunk)
    wide = wide.select("order_id", F.ceil(F.col("products") / chunk).cast("int").alias("chunks"))
    dealt = baskets.join(wide, "order_id", "left").select(
        "order_id", "product_id", F.coalesce(F.pmod(F.xxhash64("product_id"), F.col("chunks")), F.lit(0)).alias("part"))
    chunks = store(dealt.groupBy("order_id", "part").agg(F.array_sort(F.collect_list("product_id")).alias("products")))
    own = chunks.select(F.col("products").alias("one"), F.col("products").alias("other"))
    split = chunks.join(wide.select("order_id"), "order_id", "left_semi")
    across = (split.alias("a").join(split.alias("b"), "order_id").where("a.part < b.part")
              .select(F.col("a.products").alias("one"), F.col("b.products").alias("other"), F.lit(True).alias("across")))
    pairs = (own.withColumn("across", F.lit(False)).unionByName(across)
             .select(F.explode("one").alias("x"), "other", "across").select("x", F.explode("other").alias("y"), "across")
             .where("x < y or (across and x > y)")
             .groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_together")))

    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    return (pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
