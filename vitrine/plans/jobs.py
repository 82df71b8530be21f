"""One job per published query: ``job(spark, source_folder) -> DataFrame``.

``source_folder`` holds the shop's raw tables as ``<table>.parquet``.  Jobs
that read only return lazy DataFrames; jobs that write (Bronze, landing,
Gold, the refresh) write under a fresh folder of the session's shared work
root (``spark.checkpoint.dir``) and return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.concurrency import run_concurrently
from vitrine.functions.frames import union_all
from vitrine.operators import audit as A
from vitrine.operators import checks as Q
from vitrine.operators import gold as G
from vitrine.operators import metrics as M
from vitrine.operators import reconcile as X
from vitrine.operators import rules as R
from vitrine.operators import baskets, carts, catalog, cube, customers, flow, retention, search_index, stock
from vitrine.operators.categories import category_ancestry, category_revenue_rollup
from vitrine.operators.privacy import audit_pii_columns, relation_columns
from vitrine.plans import layers, quarantine, suite
from vitrine.plans.models import line_facts, order_facts, silver_subset, silver_views, store_order_facts
from vitrine.schemas import CORE_SOURCE_TABLES
from vitrine.sources import landing
from vitrine.sources.bronze import bronze_load, exclude_sensitive
from vitrine.sources.tables import keep, new_run_folder, present_tables, read_table, read_tables, table_path
from vitrine.streaming.status import order_status_latest as stream_order_status

DEFAULT_SEARCH = "widget"
DEFAULT_SNAPSHOT_DAY = "2026-12-31"


def _stg(spark: SparkSession, folder: str, view: str) -> DataFrame:
    return silver_subset(spark, folder, view)[view]


def _raw(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return list(read_tables(spark, folder, tables).values())


# Silver views.

def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_users")


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_categories")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_products")


def stg_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_product_variants")


def stg_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_inventory")


def stg_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_addresses")


def stg_product_images(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_product_images")


def stg_carts(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_carts")


def stg_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_cart_items")


def stg_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_carriers")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_order_items")


def stg_order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_order_status_history")


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_payments")


def stg_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_shipments")


def stg_inventory_movements(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder, "stg_inventory_movements")


# Gold models.

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return G.dim_customer(_stg(spark, folder, "stg_users"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return G.dim_date(_stg(spark, folder, "stg_orders"))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_subset(spark, folder, "stg_product_variants", "stg_products", "stg_categories")
    return G.dim_product(s["stg_product_variants"], s["stg_products"], s["stg_categories"])


def payments_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return G.payments_by_order(_stg(spark, folder, "stg_payments"))


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_facts(spark, folder)[0]


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return line_facts(spark, folder)[1]


# Metrics, monthly by default.

def recognized_revenue(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    return M.recognized_revenue(order_facts(spark, folder)[0], period)


def paid_orders(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    return M.paid_orders(order_facts(spark, folder)[0], period)


def average_ticket(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    return M.average_ticket(order_facts(spark, folder)[0], period)


def units_sold(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    return M.units_sold(line_facts(spark, folder)[1], period)


def merchandise_revenue(spark: SparkSession, folder: str, period: str = "month") -> DataFrame:
    return M.merchandise_revenue(line_facts(spark, folder)[1], period)


def sales_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    orders, items = line_facts(spark, folder)
    return M.sales_scorecard(orders, items, "month")


# Generic checks, bound to the order tables.

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(_stg(spark, folder, "stg_orders"), "order_number", ["order_id"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_stg(spark, folder, "stg_orders"), "order_number")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_accepted_values(_stg(spark, folder, "stg_orders"), "status",
                                   suite.ORDER_STATUSES)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_subset(spark, folder, "stg_orders", "stg_users")
    return Q.check_relationships(s["stg_orders"], "user_id", s["stg_users"], "user_id",
                                 ["order_id", "user_id"])


def check_composite_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Order and product pairs on several lines; counted before orders are looked up, so a long order is no burden."""
    s = silver_subset(spark, folder, "stg_orders", "stg_order_items")
    lines = s["stg_order_items"].select("order_id", F.col("variant_id").alias("product_key"))
    repeated = Q.check_composite_unique(lines, ("order_id", "product_key"))
    return repeated.join(s["stg_orders"].select("order_id"), "order_id", "left_semi")


# Business rules.

def check_order_items_grain(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_order_items_grain(_stg(spark, folder, "stg_order_items"))


def check_cart_items_grain(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_cart_items_grain(_stg(spark, folder, "stg_cart_items"))


def check_image_sort_unique(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_image_sort_unique(_stg(spark, folder, "stg_product_images"))


def check_cart_qty_positive(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_cart_qty_positive(_stg(spark, folder, "stg_cart_items"))


def check_movement_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_movement_nonzero(_stg(spark, folder, "stg_inventory_movements"))


def check_inventory_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_inventory_nonnegative(_stg(spark, folder, "stg_inventory"))


def check_order_item_limits(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_order_item_limits(_stg(spark, folder, "stg_order_items"))


def check_order_values_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_order_values_nonnegative(_stg(spark, folder, "stg_orders"))


def check_payment_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_payment_nonnegative(_stg(spark, folder, "stg_payments"))


def check_price_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_price_nonnegative(_stg(spark, folder, "stg_product_variants"))


def check_shipment_chronology(spark: SparkSession, folder: str) -> DataFrame:
    return R.check_shipment_chronology(_stg(spark, folder, "stg_shipments"))


# Reconciliations and privacy.

def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return X.reconcile_order_totals(order_facts(spark, folder)[0])


def reconcile_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines are summed per order straight from Silver, before they meet the orders."""
    s = silver_subset(spark, folder, "stg_orders", "stg_order_items")
    return X.reconcile_item_totals(s["stg_orders"], s["stg_order_items"])


def reconcile_captured_revenue(spark: SparkSession, folder: str) -> DataFrame:
    orders, _ = order_facts(spark, folder)
    return X.reconcile_captured_revenue(orders, _stg(spark, folder, "stg_payments"))


def check_currencies(spark: SparkSession, folder: str) -> DataFrame:
    orders, items = line_facts(spark, folder)
    return X.check_currencies(orders, items, _stg(spark, folder, "stg_payments"))


PII_AUDITED_SOURCES = ("users", "categories", "products", "product_variants", "carriers",
                       "shop_orders", "payments")


def audit_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the column names of the Silver views and Gold tables of the customer,
    catalogue, carrier, order and payment tables (only schemas are read)."""
    silver = silver_views(spark, folder, PII_AUDITED_SOURCES)
    gold = {
        "dim_customer": G.dim_customer(silver["stg_users"]),
        "dim_date": G.dim_date(silver["stg_orders"]),
        "dim_product": G.dim_product(
            silver["stg_product_variants"], silver["stg_products"], silver["stg_categories"]
        ),
        "fct_orders": G.fct_orders(silver["stg_orders"], silver["stg_payments"]),
    }
    return audit_pii_columns(relation_columns(spark, {**silver, **gold}))


# Source audit and ad-hoc queries.

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.table_row_counts(read_tables(spark, folder, CORE_SOURCE_TABLES))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return A.orders_by_status(read_table(spark, folder, "shop_orders"))


def audit_inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_inventory_ledger(*_raw(spark, folder, "inventory", "inventory_movements"))


def audit_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_grand_total(read_table(spark, folder, "shop_orders"))


def audit_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_line_totals(*_raw(spark, folder, "shop_orders", "order_items"))


def audit_orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_orders_without_lines(*_raw(spark, folder, "shop_orders", "order_items"))


def audit_fulfilled_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_fulfilled_without_payment(*_raw(spark, folder, "shop_orders", "payments"))


def audit_delivered_without_shipment(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_delivered_without_shipment(*_raw(spark, folder, "shop_orders", "shipments"))


SOURCE_AUDITS = (
    ("audit_inventory_ledger", audit_inventory_ledger),
    ("audit_grand_total", audit_grand_total),
    ("audit_line_totals", audit_line_totals),
    ("audit_orders_without_lines", audit_orders_without_lines),
    ("audit_fulfilled_without_payment", audit_fulfilled_without_payment),
    ("audit_delivered_without_shipment", audit_delivered_without_shipment),
)


def source_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six source audits' mismatch counts, computed by one job."""
    parts = [
        job(spark, folder).agg(F.count(F.lit(1)).alias("mismatches")).select(
            F.lit(name).alias("check_name"), "mismatches"
        )
        for name, job in SOURCE_AUDITS
    ]
    return union_all(parts)


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return A.top_products(*_raw(spark, folder, "order_items", "product_variants", "products"), k=k)


def search_products(spark: SparkSession, folder: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    return A.search_products(read_table(spark, folder, "products"), query)


def product_search_index(spark: SparkSession, folder: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    """Store the word index of all products and answer ``query`` from it; the whole index."""
    target = new_run_folder(spark, "product_search_index")
    search_index.write_index(search_index.word_entries(read_table(spark, folder, "products")), target)
    search_index.search_index(spark, target, query).write.parquet(table_path(f"{target}-answers", "products"))
    return search_index.read_index(spark, target)


# Stock, baskets and customers.

def stock_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a variant was out of stock by its ledger."""
    return stock.stock_outs(read_table(spark, folder, "inventory_movements"), keep("stock_outs"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of products is bought in the same order."""
    return baskets.bought_together(line_facts(spark, folder)[1], read_table(spark, folder, "product_variants"), keep("baskets"))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """How often carts with each variant are abandoned, and the value left behind."""
    return carts.cart_abandonment(*_raw(spark, folder, "carts", "cart_items", "product_variants"))


def cart_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order placed from each converted cart, and what changed at checkout."""
    return carts.cart_orders(*_raw(spark, folder, "carts", "cart_items", "shop_orders", "order_items"))


def order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of orders between statuses per month, and how long they take."""
    return flow.order_flow(*_raw(spark, folder, "order_status_history"))


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue scores of every paying customer."""
    return customers.customer_scores(order_facts(spark, folder)[0])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every selection of month, category and country."""
    return cube.sales_cube(line_facts(spark, folder)[1], dim_product(spark, folder), *_raw(spark, folder, "shop_orders"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Paying customers per monthly cohort and month since."""
    return retention.customer_retention(order_facts(spark, folder)[0], dim_customer(spark, folder))


def data_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Type, nulls and distinct values of every column of every source table but the credentials."""
    tables = read_tables(spark, folder, present_tables(spark, folder))
    return catalog.merged_catalog(union_all([catalog.column_sketches(exclude_sensitive(df, name), name) for name, df in tables.items()]))


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside orders that fail a check, with all that belongs to them; the checks each order fails."""
    return quarantine.quarantine_orders(spark, folder, new_run_folder(spark, "order_quarantine"))


# The category tree.

def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return category_ancestry(read_table(spark, folder, "categories"))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_subset(spark, folder, "stg_orders", "stg_payments", "stg_order_items",
                      "stg_product_variants", "stg_products", "stg_categories")
    _, items = store_order_facts(spark, s)
    products = G.dim_product(s["stg_product_variants"], s["stg_products"], s["stg_categories"])
    ancestry = category_ancestry(read_table(spark, folder, "categories"))
    return category_revenue_rollup(items, products, ancestry, "month")


# Streaming.

def order_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the status log table to its end and return each order's current status."""
    work = new_run_folder(spark, "order_status_latest")
    return stream_order_status(spark, table_path(folder, "order_status_history"), work)


# Layer jobs that write.

def bronze_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the core source tables of ``folder`` into a fresh Bronze folder; the load summary."""
    bronze = f"{new_run_folder(spark, 'bronze_load')}/bronze"
    return bronze_load(spark, folder, bronze, CORE_SOURCE_TABLES)


def landing_snapshot_write(spark: SparkSession, folder: str,
                           day: str = DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """Write day ``day`` of every source table to a fresh landing root; rows stored per table."""
    root = new_run_folder(spark, "landing")

    def write(table: str) -> tuple[str, str, int]:
        landing.write_snapshot(read_table(spark, folder, table), root, table, day)
        return table, day, landing.read_snapshot(spark, root, table, day, day).count()

    rows = run_concurrently([lambda t=t: write(t) for t in present_tables(spark, folder)])
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("dt", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Silver views over the Bronze tables in ``folder``; the Silver check report.

    A raw extract serves as Bronze: Bronze is its exact copy, and no Silver
    view selects the credential column.
    """
    return layers.silver_build(spark, folder, CORE_SOURCE_TABLES)[1]


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish Gold from the Silver views over ``folder``; the Gold report."""
    views = silver_views(spark, folder, CORE_SOURCE_TABLES, publish=True)
    return layers.gold_build(spark, views, f"{new_run_folder(spark, 'gold_build')}/gold")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gated Bronze, Silver and Gold refresh into a fresh root; the layer reports."""
    return layers.daily_refresh(spark, folder, new_run_folder(spark, "refresh"), CORE_SOURCE_TABLES)


def rerun_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold twice from the same Silver and report any difference."""
    views = silver_views(spark, folder, CORE_SOURCE_TABLES)
    return layers.rerun_consistency(spark, views, new_run_folder(spark, "rerun"))


def declared_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared generic check (not-null, unique, accepted values, relationships,
    composite keys) on the source tables, Silver and Gold, with its violation count."""
    generic = {"not_null", "unique", "accepted", "relationship", "composite"}
    tables = present_tables(spark, folder)
    silver = silver_views(spark, folder, tables)
    relations = {**read_tables(spark, folder, tables), **silver}

    def sources_and_silver() -> DataFrame:
        checks = suite.bronze_checks(tables) + suite.silver_checks(list(silver))
        return suite.collect_report(
            spark, suite.count_violations(spark, [c for c in checks if c.kind in generic], relations)
        )

    def gold() -> DataFrame:
        # The Gold checks need the stored Gold; the other checks run meanwhile.
        stored = layers.write_gold(spark, silver, f"{new_run_folder(spark, 'check_suite')}/gold")
        checks = [c for c in suite.gold_checks() if c.kind in generic]
        return suite.collect_report(
            spark, suite.count_violations(spark, checks, {**relations, **stored})
        )

    return union_all(run_concurrently([sources_and_silver, gold]))

