"""Financial reconciliations and currency checks on Gold.

Arithmetic is exact: operands are widened to ``decimal(38,2)`` before any
sum or difference, and the one-cent tolerance is a decimal literal, so no
comparison goes through a double or overflows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import cent, exact, summed, zero
from vitrine.functions.text import is_currency_code


def totals_differ(df: DataFrame) -> DataFrame:
    """Rows whose grand total differs from subtotal - discount + shipping.

    A null operand passes.
    """
    expected = exact(F.col("subtotal")) - exact(F.col("discount_total")) + exact(
        F.col("shipping_total")
    )
    return df.where(exact(F.col("grand_total")) != expected)


def lines_differ(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose lines' total is off subtotal - discount by more than a cent per line.

    Lines are reduced to one row per order (combined map-side) before they
    meet the orders; orders without lines are skipped and a null operand
    passes.  Exactly one cent per line is allowed.
    """
    per_order = lines.groupBy("order_id").agg(
        summed(F.col("line_total")).alias("line_sum"),
        F.count(F.lit(1)).alias("line_count"),
    )
    joined = orders.select("order_id", "subtotal", "discount_total").join(
        per_order, "order_id", "inner"
    )
    gap = F.abs(F.col("line_sum") - (exact(F.col("subtotal")) - exact(F.col("discount_total"))))
    tolerance = cent() * F.col("line_count").cast(T.DecimalType(20, 0))
    return joined.where(gap > tolerance).select("order_id")


def reconcile_order_totals(fct_orders: DataFrame) -> DataFrame:
    """Orders of the fact whose totals do not add up."""
    return totals_differ(fct_orders).select("order_id")


def reconcile_item_totals(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Orders of the fact whose lines do not add up to subtotal minus discount."""
    return lines_differ(fct_orders, fct_order_items)


def reconcile_captured_revenue(fct_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Currencies whose Gold revenue differs from the captured payments.

    Gold revenue is summed by the order's currency, captures by the
    payment's.  Null currencies are left out on both sides; a currency on
    one side only is compared with zero.
    """
    gold = (
        fct_orders.where(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(summed(F.col("recognized_revenue")).alias("gold_revenue"))
    )
    captured = (
        stg_payments.where((F.col("status") == "captured") & F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(summed(F.col("amount")).alias("captured_amount"))
    )
    both = gold.join(captured, "currency", "full")
    return both.where(
        F.coalesce(F.col("gold_revenue"), zero()) != F.coalesce(F.col("captured_amount"), zero())
    ).select("currency")


INVALID_CODE = "invalid_currency_code"
ITEM_MISMATCH = "item_order_currency_mismatch"
PAYMENT_MISMATCH = "payment_order_currency_mismatch"


def check_currencies(fct_orders: DataFrame, fct_order_items: DataFrame,
                     stg_payments: DataFrame) -> DataFrame:
    """Malformed currency codes, and lines or payments in another currency than their order.

    A code is well formed when it is exactly three ASCII capitals.  A
    mismatch needs both currencies set and reports the child's code.
    ``record_id`` is the order id as text for orders and lines, the payment
    id for payments.  Repeated rows are kept.
    """
    def invalid(df: DataFrame, relation: str, key: str) -> DataFrame:
        return df.where(~F.coalesce(is_currency_code(F.col("currency")), F.lit(False))).select(
            F.lit(INVALID_CODE).alias("violation"),
            F.lit(relation).alias("source_relation"),
            F.col(key).cast("string").alias("record_id"),
            F.col("currency"),
        )

    order_currency = fct_orders.select(
        F.col("order_id").alias("o_order_id"), F.col("currency").alias("order_currency")
    ).where(F.col("order_currency").isNotNull())

    def mismatch(df: DataFrame, violation: str, relation: str, key: str) -> DataFrame:
        keep = ["order_id", "currency"] + ([key] if key != "order_id" else [])
        child = df.where(F.col("currency").isNotNull()).select(*keep)
        joined = child.join(order_currency, F.col("order_id") == F.col("o_order_id"), "inner")
        return joined.where(F.col("currency") != F.col("order_currency")).select(
            F.lit(violation).alias("violation"),
            F.lit(relation).alias("source_relation"),
            F.col(key).cast("string").alias("record_id"),
            F.col("currency"),
        )

    return (
        invalid(fct_orders, "fct_orders", "order_id")
        .unionByName(invalid(fct_order_items, "fct_order_items", "order_id"))
        .unionByName(invalid(stg_payments, "stg_payments", "payment_id"))
        .unionByName(mismatch(fct_order_items, ITEM_MISMATCH, "fct_order_items", "order_id"))
        .unionByName(mismatch(stg_payments, PAYMENT_MISMATCH, "stg_payments", "payment_id"))
    )
