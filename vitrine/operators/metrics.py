"""Sales metrics over the Gold facts, per currency and UTC period.

The period is a day, month (default), quarter or year, derived from the
fact's ``date_key``; facts without a date form one group with a null
``period_start``.  Currency is grouped as stored, so money is never added
across currencies.  Each metric is one aggregate, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import divide_to_cents, summed
from vitrine.functions.time import date_of_key, period_start


def _with_period(fact: DataFrame, period: str) -> DataFrame:
    return fact.withColumn("period_start", period_start(date_of_key(F.col("date_key")), period))


def recognized_revenue(fct_orders: DataFrame, period: str = "month") -> DataFrame:
    """Captured revenue per currency and period; refunds are not netted."""
    return (
        _with_period(fct_orders, period)
        .groupBy("currency", "period_start")
        .agg(summed(F.col("recognized_revenue")).alias("recognized_revenue"))
    )


def paid_orders(fct_orders: DataFrame, period: str = "month") -> DataFrame:
    """Orders with positive recognized revenue per currency and period.

    Order status is ignored, and an order whose only capture is zero is not
    paid.  Groups with orders but none paid report 0.
    """
    return (
        _with_period(fct_orders, period)
        .groupBy("currency", "period_start")
        .agg(F.count_if(F.col("recognized_revenue") > 0).alias("paid_orders"))
    )


def average_ticket(fct_orders: DataFrame, period: str = "month") -> DataFrame:
    """Recognized revenue per paid order, rounded half away from zero to cents.

    Null when the group has no paid order.  Numerator and denominator come
    from the same aggregate.
    """
    grouped = (
        _with_period(fct_orders, period)
        .groupBy("currency", "period_start")
        .agg(
            summed(F.col("recognized_revenue")).alias("revenue"),
            F.count_if(F.col("recognized_revenue") > 0).alias("paid"),
        )
    )
    return grouped.select(
        "currency", "period_start",
        divide_to_cents(F.col("revenue"), F.col("paid")).alias("average_ticket"),
    )


def _captured_lines(fct_order_items: DataFrame, period: str) -> DataFrame:
    return _with_period(fct_order_items.where(F.col("has_captured_payment")), period)


def units_sold(fct_order_items: DataFrame, period: str = "month") -> DataFrame:
    """Units on orders with a captured payment, per period across currencies."""
    return (
        _captured_lines(fct_order_items, period)
        .groupBy("period_start")
        .agg(F.sum("qty").cast(T.LongType()).alias("units_sold"))
    )


def merchandise_revenue(fct_order_items: DataFrame, period: str = "month") -> DataFrame:
    """Line totals on orders with a capture, per currency and period; no shipping."""
    return (
        _captured_lines(fct_order_items, period)
        .groupBy("currency", "period_start")
        .agg(summed(F.col("line_total")).alias("merchandise_revenue"))
    )


def sales_scorecard(fct_orders: DataFrame, fct_order_items: DataFrame,
                    period: str = "month") -> DataFrame:
    """Revenue, paid orders, ticket, merchandise revenue and units per currency and period.

    Order-side and line-side measures are stacked into one relation and
    reduced by a single aggregate, which groups null currencies and null
    periods together without a null-safe outer join.  Order measures are
    null for a group without orders; line measures are 0 for a group without
    captured lines.
    """
    money = T.DecimalType(38, 2)
    orders = _with_period(fct_orders, period).select(
        "currency", "period_start",
        F.col("recognized_revenue").cast(money).alias("order_revenue"),
        F.when(F.col("recognized_revenue") > 0, 1).otherwise(0).cast("long").alias("order_paid"),
        F.lit(None).cast(money).alias("line_total"),
        F.lit(None).cast("long").alias("line_qty"),
    )
    lines = _captured_lines(fct_order_items, period).select(
        "currency", "period_start",
        F.lit(None).cast(money).alias("order_revenue"),
        F.lit(None).cast("long").alias("order_paid"),
        F.col("line_total").cast(money).alias("line_total"),
        F.col("qty").cast("long").alias("line_qty"),
    )
    grouped = orders.unionByName(lines).groupBy("currency", "period_start").agg(
        summed(F.col("order_revenue")).alias("recognized_revenue"),
        F.sum("order_paid").alias("paid_orders"),
        summed(F.col("line_total")).alias("merchandise_revenue"),
        F.sum("line_qty").alias("units_sold"),
    )
    return grouped.select(
        "currency", "period_start", "recognized_revenue",
        F.col("paid_orders").cast(T.LongType()).alias("paid_orders"),
        divide_to_cents(F.col("recognized_revenue"), F.col("paid_orders")).alias("average_ticket"),
        F.coalesce(F.col("merchandise_revenue"), F.lit(0).cast(money)).alias("merchandise_revenue"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast(T.LongType()).alias("units_sold"),
    )
