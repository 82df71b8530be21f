"""Gold models: a star schema of three dimensions and two facts.

Keys are the renamed natural keys, never generated.  Dimensions are current
state (type 1).  Money stays in the order's currency and is never added
across currencies.  Payments are reduced to one row per order before they
meet the orders, so an order is never repeated by its payments; the reduced
side is already hash-partitioned on ``order_id``, which the join reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import summed, zero
from vitrine.functions.time import date_key

CAPTURED = "captured"
REFUNDED = "refunded"


def dim_customer(stg_users: DataFrame) -> DataFrame:
    """One row per user account; deleted and inactive accounts stay.

    No name, e-mail, phone or address reaches this table.
    """
    return stg_users.select(
        F.col("user_id").alias("customer_key"),
        "is_active",
        "created_at_utc",
        F.col("deleted_at_utc").isNotNull().alias("is_deleted"),
    )


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """One row per UTC calendar date on which at least one order was placed.

    Dates are deduplicated before the calendar attributes are derived.  The
    week is the ISO week and the weekday the ISO weekday (Monday 1), while
    the year is the civil year: 2021-01-01 is in ISO week 53 of year 2021.
    """
    days = (
        stg_orders.where(F.col("ordered_at_utc").isNotNull())
        .select(F.to_date("ordered_at_utc").alias("full_date"))
        .distinct()
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
    )


def dim_product(stg_product_variants: DataFrame, stg_products: DataFrame,
                stg_categories: DataFrame) -> DataFrame:
    """One row per variant with its product and direct category.

    Inactive, deleted and orphaned variants and products stay, with the
    missing side's columns null.  The category is the product's own, not an
    ancestor.
    """
    products = stg_products.select(
        "product_id",
        "category_id",
        F.col("name").alias("product_name"),
        F.col("is_active").alias("product_is_active"),
    )
    categories = stg_categories.select("category_id", F.col("name").alias("category_name"))
    joined = (
        stg_product_variants.alias("v")
        .join(products.alias("p"), F.col("v.product_id") == F.col("p.product_id"), "left")
        .join(categories.alias("c"), F.col("p.category_id") == F.col("c.category_id"), "left")
    )
    return joined.select(
        F.col("v.variant_id").alias("product_key"),
        F.col("v.product_id").alias("product_id"),
        F.col("v.sku").alias("sku"),
        F.col("p.product_name").alias("product_name"),
        F.col("v.name").alias("variant_name"),
        F.col("p.category_id").alias("category_id"),
        F.col("c.category_name").alias("category_name"),
        F.col("v.price").alias("list_price"),
        F.col("v.currency").alias("currency"),
        F.col("p.product_is_active").alias("product_is_active"),
        F.col("v.is_active").alias("variant_is_active"),
    )


def payments_by_order(stg_payments: DataFrame) -> DataFrame:
    """Payments reduced to one row per order (null order ids form one row).

    Captured revenue and refunded amount are sums of the matching statuses,
    compared exactly; refunds are not netted against revenue.  All five
    measures come from one aggregate, combined map-side before the shuffle,
    so an order with very many payments costs one row per task.
    """
    status = F.col("status")
    amount = F.col("amount")
    return stg_payments.groupBy("order_id").agg(
        F.coalesce(summed(F.when(status == CAPTURED, amount)), zero()).alias("recognized_revenue"),
        F.coalesce(summed(F.when(status == REFUNDED, amount)), zero()).alias("refunded_amount"),
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(status == CAPTURED).alias("captured_payment_count"),
        F.count_if(status == REFUNDED).alias("refunded_payment_count"),
    )


def fct_orders(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per order of any status, with keys, totals and payment measures.

    ``date_key`` is the UTC date of ``ordered_at`` (null when unknown) and
    ``customer_key`` the stored user id, even when no such user exists.
    Orders without payments get zero measures.
    """
    pays = payments_by_order(stg_payments)
    joined = stg_orders.alias("o").join(
        pays.alias("p"), F.col("o.order_id") == F.col("p.order_id"), "left"
    )

    def zero_filled(name: str, dtype: T.DataType) -> Column:
        return F.coalesce(F.col(f"p.{name}"), F.lit(0).cast(dtype)).cast(dtype).alias(name)

    return joined.select(
        F.col("o.order_id").alias("order_id"),
        date_key(F.to_date(F.col("o.ordered_at_utc"))).alias("date_key"),
        F.col("o.user_id").alias("customer_key"),
        F.col("o.order_number").alias("order_number"),
        F.col("o.status").alias("status"),
        F.col("o.currency").alias("currency"),
        F.col("o.subtotal").alias("subtotal"),
        F.col("o.discount_total").alias("discount_total"),
        F.col("o.shipping_total").alias("shipping_total"),
        F.col("o.grand_total").alias("grand_total"),
        zero_filled("recognized_revenue", T.DecimalType(38, 2)),
        zero_filled("refunded_amount", T.DecimalType(38, 2)),
        zero_filled("payment_count", T.LongType()),
        zero_filled("captured_payment_count", T.LongType()),
        zero_filled("refunded_payment_count", T.LongType()),
    )


def fct_order_items(stg_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """One row per order line whose order is in ``fct_orders``.

    Lines inherit the order's date, customer, status, currency and whether it
    has any capture (a zero-amount capture counts).  Item measures are
    copied, not recomputed; repeated lines stay.
    """
    orders = fct_orders.select(
        "order_id", "date_key", "customer_key", "status", "currency",
        (F.col("captured_payment_count") > 0).alias("has_captured_payment"),
    )
    joined = stg_order_items.alias("i").join(
        orders.alias("o"), F.col("i.order_id") == F.col("o.order_id"), "inner"
    )
    return joined.select(
        F.col("i.order_id").alias("order_id"),
        F.col("o.date_key").alias("date_key"),
        F.col("o.customer_key").alias("customer_key"),
        F.col("i.variant_id").alias("product_key"),
        F.col("o.status").alias("status"),
        F.col("o.currency").alias("currency"),
        F.col("o.has_captured_payment").alias("has_captured_payment"),
        F.col("i.unit_price").alias("unit_price"),
        F.col("i.qty").cast(T.LongType()).alias("qty"),
        F.col("i.discount").alias("discount"),
        F.col("i.line_total").alias("line_total"),
    )
