"""Writing accepted and quarantined rows apart, and order facts from the accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.operators import gold as G
from vitrine.operators.quarantine import ROUTED, failed_checks, routed, verdicts
from vitrine.operators.silver import SILVER_BY_SOURCE, SILVER_MODELS, conform
from vitrine.plans import suite
from vitrine.plans.models import silver_subset
from vitrine.schemas import GOLD_CONTRACTS
from vitrine.sources.publish import publish_table
from vitrine.sources.tables import read_table, table_path


def quarantine_orders(spark: SparkSession, source_folder: str, target: str) -> DataFrame:
    """Route the orders of ``source_folder`` and what belongs to them; (order_id, check_name) of all failures.

    ``target`` then holds ``routed/<table>.parquet``, split by the column ``quarantined``
    in one pass over each table, the failures, and ``gold`` with fct_orders and
    fct_order_items built from accepted rows only.
    """
    silver = silver_subset(spark, source_folder, "stg_orders", "stg_order_items", "stg_payments", "stg_shipments",
                           "stg_users", "stg_product_variants", "stg_carriers")
    failed_checks(silver, suite.ORDER_STATUSES, suite.PAYMENT_STATUSES, suite.PAYMENT_PROVIDERS).write.parquet(table_path(target, "failures"))
    failures = read_table(spark, target, "failures")
    verdicts(silver["stg_orders"], failures).write.parquet(table_path(target, "verdicts"))
    verdict = read_table(spark, target, "verdicts")

    def route(table: str) -> None:
        rows = routed(read_table(spark, source_folder, table), verdict)
        rows.write.partitionBy("quarantined").parquet(table_path(f"{target}/routed", table))

    run_concurrently([lambda t=t: route(t) for t in ROUTED])
    accepted = {SILVER_BY_SOURCE[t]: conform(read_routed(spark, target, t, source_folder), SILVER_MODELS[SILVER_BY_SOURCE[t]]) for t in ROUTED}
    publish_table(G.fct_orders(accepted["stg_orders"], accepted["stg_payments"]), table_path(f"{target}/gold", "fct_orders"), GOLD_CONTRACTS["fct_orders"])
    publish_table(G.fct_order_items(accepted["stg_order_items"], read_table(spark, f"{target}/gold", "fct_orders")),
                  table_path(f"{target}/gold", "fct_order_items"), GOLD_CONTRACTS["fct_order_items"])
    return failures


def read_routed(spark: SparkSession, target: str, table: str, source_folder: str, quarantined: bool = False) -> DataFrame:
    """The accepted, or the quarantined, rows of a routed table; the other ones' files are not read."""
    stored = read_table(spark, source_folder, table).schema.add("quarantined", "boolean")
    return spark.read.schema(stored).parquet(table_path(f"{target}/routed", table)).where(F.col("quarantined") == quarantined).drop("quarantined")
