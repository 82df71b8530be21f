"""Source audit and ad-hoc queries over the raw tables.

The six audits return the violating keys; their mismatch count is the row
count.  Correlated NOT EXISTS tests are written as anti joins against the
other side's deduplicated keys (deduplicated map-side, so a hot key such as
the best-selling variant shrinks to one row per task before the shuffle).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.frames import union_all
from vitrine.functions.money import summed
from vitrine.functions.text import fold_query, folded_tokens, search_text
from vitrine.operators.reconcile import lines_differ, totals_differ

FULFILLED_STATUSES = ("paid", "processing", "shipped", "delivered")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every given table, sorted by table name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    return union_all(parts).orderBy("table_name")


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per status as stored (null is a group), largest first, then by status."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("status").asc_nulls_first())
    )


def audit_inventory_ledger(inventory: DataFrame, inventory_movements: DataFrame) -> DataFrame:
    """Stock rows whose on-hand quantity differs from the variant's summed ledger.

    A variant without movements has ledger 0; movements of variants without
    a stock row are ignored; a null on-hand quantity passes.
    """
    ledger = inventory_movements.groupBy("variant_id").agg(
        F.sum(F.col("quantity_delta").cast(T.LongType())).alias("ledger_sum")
    )
    joined = inventory.select("variant_id", "quantity_on_hand").join(ledger, "variant_id", "left")
    ledger_quantity = F.coalesce(F.col("ledger_sum"), F.lit(0).cast(T.LongType()))
    return joined.where(F.col("quantity_on_hand") != ledger_quantity).select(
        "variant_id", "quantity_on_hand", ledger_quantity.alias("ledger_quantity")
    )


def audit_grand_total(orders: DataFrame) -> DataFrame:
    """Orders whose grand total differs from subtotal - discount + shipping."""
    return totals_differ(orders).select("order_id")


def audit_line_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose lines differ from subtotal - discount by more than a cent per line."""
    return lines_differ(orders, order_items)


def _distinct_order_ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("order_id").alias("__order_id")).where(
        F.col("__order_id").isNotNull()
    ).distinct()


def audit_orders_without_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders of any status with no order line."""
    keys = _distinct_order_ids(order_items)
    return orders.join(keys, F.col("order_id") == F.col("__order_id"), "left_anti").select(
        "order_id"
    )


def audit_fulfilled_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid-or-later orders with no single captured payment equal to the grand total.

    A split payment (40 + 60 for 100) is reported, and so is an order with
    a null grand total.  Payment currency is not compared.
    """
    captures = (
        payments.where(F.col("status") == "captured")
        .select(F.col("order_id").alias("__order_id"), F.col("amount").alias("__amount"))
        .where(F.col("__order_id").isNotNull() & F.col("__amount").isNotNull())
        .distinct()
    )
    fulfilled = orders.where(F.col("status").isin(list(FULFILLED_STATUSES)))
    matched = (F.col("order_id") == F.col("__order_id")) & (
        F.col("grand_total") == F.col("__amount")
    )
    return fulfilled.join(captures, matched, "left_anti").select("order_id")


def audit_delivered_without_shipment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Delivered orders with no shipment row (an unshipped shipment still counts)."""
    keys = _distinct_order_ids(shipments)
    delivered = orders.where(F.col("status") == "delivered")
    return delivered.join(keys, F.col("order_id") == F.col("__order_id"), "left_anti").select(
        "order_id"
    )


def top_products(order_items: DataFrame, product_variants: DataFrame, products: DataFrame,
                 k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest summed line totals.

    All statuses and currencies are summed together, as the shop's ad-hoc
    report does; ties are broken by name.  Lines are summed per variant
    first, so the join and the name grouping see one row per variant.
    """
    per_variant = order_items.groupBy("variant_id").agg(
        summed(F.col("line_total")).alias("variant_revenue")
    )
    joined = per_variant.join(
        product_variants.select("variant_id", "product_id"), "variant_id", "inner"
    ).join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "inner")
    return (
        joined.groupBy("product_name")
        .agg(summed(F.col("variant_revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


def search_products(products: DataFrame, query: str = "widget") -> DataFrame:
    """Products whose name and description together contain every query token.

    Tokens are runs of Unicode letters or digits, lower-cased, with simple
    plurals folded on both sides; accents matter.  This is a token match,
    not a linguistic stemmer.  An empty query matches nothing.
    """
    wanted = fold_query(query)
    if not wanted:
        return products.where(F.lit(False)).select("product_id", "name")
    # The lower-cased text is built once; a substring pre-filter on it keeps
    # the tokenizer off rows that cannot match.
    texts = products.select(
        "product_id", "name", search_text(F.col("name"), F.col("description")).alias("__text")
    )
    prefilter = F.lit(True)
    for forms in wanted:  # the last form is part of the others
        prefilter = prefilter & F.col("__text").contains(forms[-1])
    candidates = texts.where(prefilter).withColumn("__tokens", folded_tokens(F.col("__text")))
    match = F.lit(True)
    for forms in wanted:
        match = match & F.arrays_overlap(F.col("__tokens"), F.array(*map(F.lit, forms)))
    return candidates.where(match).select("product_id", "name")
