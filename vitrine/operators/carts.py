"""Converted and abandoned carts: the orders placed from them and the variants left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cart_abandonment(carts: DataFrame, cart_items: DataFrame, product_variants: DataFrame) -> DataFrame:
    """Per variant: carts that hold it, how many were converted or abandoned, and the units and value left.

    Lines are first reduced to one row per cart and variant, so repeated lines add units
    but no carts, and then to one per variant before prices are looked up.  A variant
    without a price has no value; lines of unknown carts do not count.
    """
    held = (cart_items.groupBy("cart_id", "variant_id").agg(F.sum(F.col("qty").cast("long")).alias("qty"))
            .join(carts.select("cart_id", "status"), "cart_id"))
    abandoned, converted = F.col("status") == "abandoned", F.col("status") == "converted"
    counts = held.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(converted).alias("converted_carts"), F.count_if(abandoned).alias("abandoned_carts"),
        F.coalesce(F.sum(F.when(abandoned, F.col("qty"))), F.lit(0)).alias("abandoned_units"))
    decided = F.col("abandoned_carts") + F.col("converted_carts")
    value = F.col("abandoned_units").cast(T.DecimalType(20, 0)) * F.col("price")
    return (counts.join(product_variants.select("variant_id", "price", "currency"), "variant_id", "left")
            .select("variant_id", "carts", "converted_carts", "abandoned_carts",
                    F.when(decided > 0, F.col("abandoned_carts") / decided).alias("abandonment_rate"),
                    "abandoned_units", value.cast(T.DecimalType(38, 2)).alias("abandoned_value"), "currency"))


def cart_orders(carts: DataFrame, cart_items: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The order placed from each converted cart, with the variants kept, dropped and added.

    A cart is last updated when its order is placed.  An order fits if it was placed in
    that second, shares a variant with the cart and belongs to the cart's user, if it has
    one.  The order with most common variants wins, then the smallest id.  Carts and orders
    meet by second and variant, so only those that share one are ever paired.
    """
    second = lambda name: F.floor(F.unix_micros(name) / 1_000_000)
    converted = carts.where("status = 'converted'").select(
        "cart_id", F.col("user_id").alias("cart_user"), second("updated_at").alias("second"),
        F.floor((F.unix_micros("updated_at") - F.unix_micros("created_at")) / 1_000_000).alias("seconds_to_order"))
    held = cart_items.select("cart_id", "variant_id").distinct()
    sold = order_items.select("order_id", "variant_id").distinct()
    placed = sold.join(shop_orders.select("order_id", "user_id", second("ordered_at").alias("second")), "order_id")
    common = (held.join(converted, "cart_id").join(placed, ["second", "variant_id"])
              .where("cart_user is null or cart_user = user_id")
              .groupBy("cart_id", "order_id").agg(F.count(F.lit(1)).alias("bought")))
    best = common.groupBy("cart_id").agg(F.max_by(F.struct("order_id", "bought"), F.struct("bought", -F.col("order_id"))).alias("best"))
    sizes = lambda lines, key: lines.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_variants"))
    chosen = (best.select("cart_id", "best.*").join(sizes(held, "cart_id"), "cart_id").join(sizes(sold, "order_id"), "order_id")
              .select("cart_id", "order_id", F.col("bought").alias("variants_bought"), (F.col("cart_id_variants") - F.col("bought")).alias("variants_dropped"),
                      (F.col("order_id_variants") - F.col("bought")).alias("variants_added")))
    return (converted.join(chosen, "cart_id", "left")
            .select("cart_id", "order_id", F.when(F.col("order_id").isNotNull(), F.col("seconds_to_order")).alias("seconds_to_order"),
                    "variants_bought", "variants_dropped", "variants_added"))
