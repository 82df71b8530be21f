"""Sales by month, category and country, with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import summed
from vitrine.functions.time import date_of_key, period_start

DIMENSIONS = ("period_start", "category_id", "country")


def sales_cube(fct_order_items: DataFrame, dim_product: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, customers, units and merchandise revenue per currency for each selection of dimensions.

    ``detail`` names the selected dimensions; the others are null.  Lines of orders with a
    captured payment count.  Orders and customers can't be added up over subtotals, so
    lines are reduced to one row per order, then to one per customer and then to the
    result: exact counts without a set of ids in any task.
    """
    lines = (fct_order_items.where("has_captured_payment")
             .join(dim_product.select("product_key", "category_id"), "product_key", "left")
             .join(orders.select("order_id", F.col("ship_country_code").alias("country")), "order_id", "left")
             .withColumn("period_start", period_start(date_of_key(F.col("date_key"))))
             .groupBy("currency", *DIMENSIONS, "order_id", "customer_key")
             .agg(F.sum("qty").alias("units"), summed(F.col("line_total")).alias("merchandise_revenue")))
    selections = []
    for chosen in product((True, False), repeat=len(DIMENSIONS)):
        used = [name for name, use in zip(DIMENSIONS, chosen) if use]
        columns = (F.when(F.lit(name in used), F.col(name)).alias(name) for name in DIMENSIONS)
        selections.append(F.struct(F.lit("+".join(used) or "total").alias("detail"), *columns))
    cells = ["currency", "detail", *DIMENSIONS]
    sums = F.sum("units").alias("units"), summed(F.col("merchandise_revenue")).alias("merchandise_revenue")
    return (lines.select("currency", "order_id", "customer_key", "units", "merchandise_revenue", F.explode(F.array(*selections)).alias("cell"))
            .select("currency", "cell.*", "order_id", "customer_key", "units", "merchandise_revenue")
            # Nearly all of these rows differ: dealt out first, no task holds the rows of all selections to add them up.
            .repartition(*cells, "customer_key", "order_id")
            .groupBy(*cells, "customer_key", "order_id").agg(*sums)
            .groupBy(*cells, "customer_key").agg(F.count(F.lit(1)).alias("orders"), *sums)
            .groupBy(*cells).agg(F.sum("orders").alias("orders"), F.count("customer_key").alias("customers"), *sums))
