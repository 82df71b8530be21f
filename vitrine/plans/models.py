"""Lazy Silver and Gold relations over a folder of Bronze (or raw) tables.

But for the stored order facts nothing here runs a job: the returned
DataFrames are plans that Catalyst inlines, prunes and pushes filters through
when a query reads them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import gold as G
from vitrine.operators.silver import SILVER_BY_SOURCE, SILVER_MODELS, conform
from vitrine.sources.publish import publish_view
from vitrine.sources.tables import new_run_folder, present_tables, read_table, read_tables, table_path


def silver_views(spark: SparkSession, folder: str, tables: Sequence[str] | None = None,
                 publish: bool = False) -> dict[str, DataFrame]:
    """The Silver view of every table in ``folder``, keyed by view name.

    With ``publish`` the views are also registered in the session catalog
    under those names (``stg_orders`` for ``shop_orders``).
    """
    tables = list(tables) if tables is not None else present_tables(spark, folder)
    views = {}
    for table, df in read_tables(spark, folder, tables).items():
        name = SILVER_BY_SOURCE[table]
        views[name] = conform(df, SILVER_MODELS[name])
        if publish:
            publish_view(views[name], name)
    return views


def silver_subset(spark: SparkSession, folder: str, *views: str) -> dict[str, DataFrame]:
    """Only the named Silver views, reading only their tables."""
    sources = [SILVER_MODELS[v].source for v in views]
    return silver_views(spark, folder, sources)


def order_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(fct_orders, fct_order_items)`` over the raw tables of ``folder``."""
    s = silver_subset(spark, folder, "stg_orders", "stg_payments", "stg_order_items")
    orders = G.fct_orders(s["stg_orders"], s["stg_payments"])
    return orders, G.fct_order_items(s["stg_order_items"], orders)


def store_order_facts(spark: SparkSession, silver: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(fct_orders, fct_order_items)`` with the orders written first.

    Joined to a stored table, the lines of an order that has very many are
    split over several tasks; a join to the orders' own joins could not be.
    """
    folder = new_run_folder(spark, "order_facts")
    G.fct_orders(silver["stg_orders"], silver["stg_payments"]).write.parquet(table_path(folder, "fct_orders"))
    orders = read_table(spark, folder, "fct_orders")
    return orders, G.fct_order_items(silver["stg_order_items"], orders)


def line_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``store_order_facts`` over the raw tables of ``folder``."""
    return store_order_facts(spark, silver_subset(spark, folder, "stg_orders", "stg_payments", "stg_order_items"))
