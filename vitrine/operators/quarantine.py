"""Orders that fail a check, set aside with everything that belongs to them.

One bad row would otherwise stop a whole refresh.  An order fails with its own row or
with any of its lines, payments and shipments; then all of them leave together, so
what stays is consistent and the facts can be built from it.

Row checks of a table share one scan.  Lines meet the variants and payments the orders
only by their keys, and an order with very many lines is an ordinary skewed join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.frames import union_all
from vitrine.functions.text import is_currency_code
from vitrine.operators import checks as Q
from vitrine.operators import reconcile as X
from vitrine.operators.rules import rule_predicate

#: Tables whose rows belong to an order, the orders themselves first.
ROUTED = ("shop_orders", "order_items", "payments", "shipments")


def _failing_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """(order_id, check_name) of each row and row check that it violates, in one scan."""
    names = F.array_compact(F.array(*(F.when(violated, F.lit(name)) for name, violated in checks.items())))
    return df.select("order_id", F.explode(names).alias("check_name"))


def failed_checks(silver: Mapping[str, DataFrame], order_statuses: tuple[str, ...], payment_statuses: tuple[str, ...],
                  payment_providers: tuple[str, ...]) -> DataFrame:
    """(order_id, check_name) of every check that an order fails, once however many rows fail it.

    ``silver`` holds stg_orders, stg_order_items, stg_payments, stg_shipments, stg_users,
    stg_product_variants and stg_carriers; all rows are judged.  Rows whose order does
    not exist are judged too, but only existing orders are returned.
    """
    orders, lines, payments, shipments = (silver[f"stg_{t}"] for t in ("orders", "order_items", "payments", "shipments"))

    def outside(column: str, allowed: tuple[str, ...]) -> Column:
        return ~F.col(column).isin(list(allowed))

    def malformed() -> Column:
        return ~F.coalesce(is_currency_code(F.col("currency")), F.lit(False))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_id", F.lit(name).alias("check_name"))

    repeated = Q.check_unique(orders, "order_number").select("order_number")
    currency = orders.select("order_id", F.col("currency").alias("order_currency"))
    found = union_all([
        _failing_rows(orders, {
            "check_not_null": F.col("order_number").isNull() | F.col("user_id").isNull() | F.col("ordered_at_utc").isNull(),
            "check_accepted_values": outside("status", order_statuses),
            "check_order_values_nonnegative": rule_predicate("check_order_values_nonnegative"),
            "check_currencies": malformed(),
        }),
        _failing_rows(lines, {"check_order_item_limits": rule_predicate("check_order_item_limits")}),
        _failing_rows(payments, {
            "check_accepted_values": outside("status", payment_statuses) | outside("provider", payment_providers),
            "check_payment_nonnegative": rule_predicate("check_payment_nonnegative"),
            "check_currencies": malformed(),
        }),
        _failing_rows(shipments, {
            "check_not_null": F.col("carrier_id").isNull(),
            "check_shipment_chronology": rule_predicate("check_shipment_chronology"),
        }),
        named(orders.join(repeated, "order_number", "left_semi"), "check_unique"),
        named(X.totals_differ(orders), "reconcile_order_totals"),
        named(X.lines_differ(orders, lines), "reconcile_item_totals"),
        named(Q.check_grain(lines, ("order_id", "variant_id")), "check_order_items_grain"),
        named(payments.join(currency, "order_id").where("currency <> order_currency"), "check_currencies"),
        named(Q.check_relationships(orders, "user_id", silver["stg_users"], "user_id"), "check_relationships"),
        named(Q.check_relationships(lines, "variant_id", silver["stg_product_variants"], "variant_id"), "check_relationships"),
        named(Q.check_relationships(shipments, "carrier_id", silver["stg_carriers"], "carrier_id"), "check_relationships"),
    ])
    return found.distinct().join(orders.select("order_id"), "order_id", "left_semi")


def verdicts(orders: DataFrame, failed: DataFrame) -> DataFrame:
    """(verdict_order, quarantined) with one row for every order id."""
    bad = failed.select("order_id", F.lit(True).alias("quarantined")).distinct()
    return (orders.select("order_id").distinct().join(bad, "order_id", "left")
            .select(F.col("order_id").alias("verdict_order"), F.coalesce("quarantined", F.lit(False)).alias("quarantined")))


def routed(rows: DataFrame, verdict: DataFrame) -> DataFrame:
    """``rows`` with ``quarantined``; a row whose order does not exist is quarantined."""
    return (rows.join(verdict, F.col("order_id") == F.col("verdict_order"), "left")
            .withColumn("quarantined", F.coalesce("quarantined", F.lit(True))).drop("verdict_order"))
