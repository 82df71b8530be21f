"""The declared check suite and its violation report.

A check is declared once, as data, and counted as cheaply as its kind
allows:

* row checks (not-null and row rules) of one relation are folded into a
  single aggregate of ``count_if`` terms, so the relation is scanned once
  for all of them;
* grouped checks (unique, accepted values, grains, composite keys) count the
  groups their query returns, with map-side partial counts;
* relationship checks reduce the child's keys to (key, rows) before the anti
  join, so a key held by a third of the rows is one row per task; unique
  checks and relationship parents share that same keyed aggregate, so Spark
  reuses its shuffle;
* custom checks (reconciliations, the PII audit) count their query's rows.

The violation count of every check equals the row count of the check's
query.  The whole report is generated as one SQL statement over temporary
views of the relations and analysed once, so building it costs one call
into Spark however many checks there are, and it runs as one action.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import rules as R
from vitrine.schemas import GOLD_CONTRACTS

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("violations", T.LongType(), False),
])

ORDER_STATUSES = ("pending", "paid", "processing", "shipped", "delivered", "cancelled")
PAYMENT_PROVIDERS = ("card", "paypal", "bank_transfer")
PAYMENT_STATUSES = ("pending", "authorized", "captured", "failed", "refunded")
MOVEMENT_REASONS = ("restock", "sale", "return", "adjustment")
CART_STATUSES = ("active", "converted", "abandoned")


@dataclass(frozen=True)
class Check:
    """One declared check on one relation."""

    layer: str
    table: str
    name: str
    kind: str  # not_null, unique, accepted, relationship, composite, grain, rule, custom
    column: str | None = None
    columns: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None
    predicate: str | None = None
    query: Callable[[Mapping[str, DataFrame]], DataFrame] | None = field(default=None, compare=False)


def not_null(layer: str, table: str, column: str) -> Check:
    return Check(layer, table, f"check_not_null:{column}", "not_null", column=column)


def unique(layer: str, table: str, column: str) -> Check:
    return Check(layer, table, f"check_unique:{column}", "unique", column=column)


def key(layer: str, table: str, column: str) -> list[Check]:
    return [not_null(layer, table, column), unique(layer, table, column)]


def accepted(layer: str, table: str, column: str, values: Sequence[str]) -> Check:
    return Check(layer, table, f"check_accepted_values:{column}", "accepted",
                 column=column, values=tuple(values))


def relationship(layer: str, table: str, column: str, parent: str, field_: str | None = None) -> Check:
    return Check(layer, table, f"check_relationships:{column}", "relationship",
                 column=column, parent=parent, parent_field=field_ or column)


def required_relationship(layer: str, table: str, column: str, parent: str,
                          field_: str | None = None) -> list[Check]:
    return [not_null(layer, table, column), relationship(layer, table, column, parent, field_)]


def rule(layer: str, table: str, name: str) -> Check:
    """A row rule of :mod:`vitrine.operators.rules`, by its query name."""
    return Check(layer, table, name, "rule", predicate=R.RULE_PREDICATES[name])


def grain(layer: str, table: str, name: str, columns: Sequence[str]) -> Check:
    return Check(layer, table, name, "grain", columns=tuple(columns))


def composite(layer: str, table: str, columns: Sequence[str]) -> Check:
    return Check(layer, table, "check_composite_unique", "composite", columns=tuple(columns))


def custom(layer: str, table: str, name: str,
           query: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Check:
    return Check(layer, table, name, "custom", query=query)


# Bronze: the first column of every source table is never null.
BRONZE_FIRST_COLUMNS: dict[str, str] = {
    "users": "user_id", "addresses": "address_id", "categories": "category_id",
    "products": "product_id", "product_variants": "variant_id", "product_images": "image_id",
    "inventory": "variant_id", "carriers": "carrier_id", "carts": "cart_id",
    "cart_items": "cart_id", "shop_orders": "order_id", "order_items": "order_id",
    "order_status_history": "history_id", "payments": "payment_id",
    "shipments": "shipment_id", "inventory_movements": "movement_id",
}


def bronze_checks(tables: Sequence[str]) -> list[Check]:
    return [not_null("bronze", t, BRONZE_FIRST_COLUMNS[t]) for t in tables if t in BRONZE_FIRST_COLUMNS]


def silver_checks(views: Sequence[str]) -> list[Check]:
    """The declared Silver checks of the given views.

    A relationship needs its parent view too; ValueError names those that are missing.
    """
    s = "silver"
    declared: dict[str, list[Check]] = {
        "stg_users": key(s, "stg_users", "user_id"),
        "stg_addresses": key(s, "stg_addresses", "address_id")
        + [relationship(s, "stg_addresses", "user_id", "stg_users")],
        "stg_categories": key(s, "stg_categories", "category_id")
        + key(s, "stg_categories", "slug")
        + [relationship(s, "stg_categories", "parent_category_id", "stg_categories", "category_id")],
        "stg_products": key(s, "stg_products", "product_id") + key(s, "stg_products", "slug")
        + [relationship(s, "stg_products", "category_id", "stg_categories")],
        "stg_product_variants": key(s, "stg_product_variants", "variant_id")
        + key(s, "stg_product_variants", "sku")
        + [relationship(s, "stg_product_variants", "product_id", "stg_products"),
           rule(s, "stg_product_variants", "check_price_nonnegative")],
        "stg_product_images": key(s, "stg_product_images", "image_id")
        + [relationship(s, "stg_product_images", "product_id", "stg_products"),
           grain(s, "stg_product_images", "check_image_sort_unique", ("product_id", "sort_order"))],
        "stg_inventory": key(s, "stg_inventory", "variant_id")
        + [relationship(s, "stg_inventory", "variant_id", "stg_product_variants"),
           rule(s, "stg_inventory", "check_inventory_nonnegative")],
        "stg_carriers": key(s, "stg_carriers", "carrier_id") + key(s, "stg_carriers", "name"),
        "stg_carts": key(s, "stg_carts", "cart_id") + key(s, "stg_carts", "session_token")
        + [relationship(s, "stg_carts", "user_id", "stg_users"),
           accepted(s, "stg_carts", "status", CART_STATUSES)],
        "stg_cart_items": required_relationship(s, "stg_cart_items", "cart_id", "stg_carts")
        + required_relationship(s, "stg_cart_items", "variant_id", "stg_product_variants")
        + [grain(s, "stg_cart_items", "check_cart_items_grain", ("cart_id", "variant_id")),
           rule(s, "stg_cart_items", "check_cart_qty_positive")],
        "stg_orders": key(s, "stg_orders", "order_id") + key(s, "stg_orders", "order_number")
        + required_relationship(s, "stg_orders", "user_id", "stg_users")
        + [accepted(s, "stg_orders", "status", ORDER_STATUSES),
           rule(s, "stg_orders", "check_order_values_nonnegative")],
        "stg_order_items": required_relationship(s, "stg_order_items", "order_id", "stg_orders")
        + required_relationship(s, "stg_order_items", "variant_id", "stg_product_variants")
        + [grain(s, "stg_order_items", "check_order_items_grain", ("order_id", "variant_id")),
           rule(s, "stg_order_items", "check_order_item_limits")],
        "stg_order_status_history": key(s, "stg_order_status_history", "history_id")
        + required_relationship(s, "stg_order_status_history", "order_id", "stg_orders")
        + [accepted(s, "stg_order_status_history", "status", ORDER_STATUSES)],
        "stg_payments": key(s, "stg_payments", "payment_id")
        + required_relationship(s, "stg_payments", "order_id", "stg_orders")
        + [not_null(s, "stg_payments", "currency"),
           accepted(s, "stg_payments", "provider", PAYMENT_PROVIDERS),
           accepted(s, "stg_payments", "status", PAYMENT_STATUSES),
           rule(s, "stg_payments", "check_payment_nonnegative")],
        "stg_shipments": key(s, "stg_shipments", "shipment_id")
        + required_relationship(s, "stg_shipments", "order_id", "stg_orders")
        + required_relationship(s, "stg_shipments", "carrier_id", "stg_carriers")
        + [rule(s, "stg_shipments", "check_shipment_chronology")],
        "stg_inventory_movements": key(s, "stg_inventory_movements", "movement_id")
        + required_relationship(s, "stg_inventory_movements", "variant_id", "stg_product_variants")
        + [relationship(s, "stg_inventory_movements", "order_id", "stg_orders"),
           accepted(s, "stg_inventory_movements", "reason", MOVEMENT_REASONS),
           rule(s, "stg_inventory_movements", "check_movement_nonzero")],
    }
    out = [c for view in views for c in declared.get(view, [])]
    missing = sorted({c.parent for c in out if c.kind == "relationship"} - set(views))
    if missing:
        raise ValueError(f"checks need the views {', '.join(missing)}")
    return out


def gold_checks() -> list[Check]:
    """The declared Gold checks, reconciliations and the personal-data audit.

    Relations needed: the five Gold tables plus stg_products, stg_categories
    and stg_payments.
    """
    from vitrine.operators import reconcile as X
    from vitrine.operators.privacy import audit_pii_columns, relation_columns

    g = "gold"
    out: list[Check] = []
    out += key(g, "dim_customer", "customer_key")
    out += [not_null(g, "dim_customer", c) for c in ("is_active", "created_at_utc", "is_deleted")]
    out += key(g, "dim_date", "date_key") + [not_null(g, "dim_date", "full_date")]
    out += key(g, "dim_product", "product_key") + key(g, "dim_product", "sku")
    out += required_relationship(g, "dim_product", "product_id", "stg_products")
    out += [relationship(g, "dim_product", "category_id", "stg_categories")]
    out += [not_null(g, "dim_product", c)
            for c in ("list_price", "currency", "product_is_active", "variant_is_active")]
    out += key(g, "fct_orders", "order_id") + key(g, "fct_orders", "order_number")
    out += [relationship(g, "fct_orders", "date_key", "dim_date"),
            relationship(g, "fct_orders", "customer_key", "dim_customer")]
    out += [not_null(g, "fct_orders", f.name) for f in GOLD_CONTRACTS["fct_orders"].fields
            if f.name not in ("order_id", "order_number")]
    out += [composite(g, "fct_order_items", ("order_id", "product_key")),
            relationship(g, "fct_order_items", "order_id", "fct_orders"),
            relationship(g, "fct_order_items", "date_key", "dim_date"),
            relationship(g, "fct_order_items", "customer_key", "dim_customer"),
            relationship(g, "fct_order_items", "product_key", "dim_product")]
    out += [not_null(g, "fct_order_items", f.name) for f in GOLD_CONTRACTS["fct_order_items"].fields]
    out += [
        custom(g, "fct_orders", "reconcile_order_totals",
               lambda r: X.reconcile_order_totals(r["fct_orders"])),
        custom(g, "fct_order_items", "reconcile_item_totals",
               lambda r: X.reconcile_item_totals(r["fct_orders"], r["fct_order_items"])),
        custom(g, "fct_orders", "reconcile_captured_revenue",
               lambda r: X.reconcile_captured_revenue(r["fct_orders"], r["stg_payments"])),
        custom(g, "fct_orders", "check_currencies",
               lambda r: X.check_currencies(r["fct_orders"], r["fct_order_items"], r["stg_payments"])),
    ]
    # One audit of the columns of all Gold tables.
    out.append(custom(g, "dim_customer", "audit_pii_columns", lambda r: audit_pii_columns(
        relation_columns(r["dim_customer"].sparkSession, {t: r[t] for t in GOLD_CONTRACTS}))))
    return out


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _head(c: Check) -> str:
    return f"{_literal(c.layer)} AS layer, {_literal(c.table)} AS table_name, " \
           f"{_literal(c.name)} AS check_name"


def _keys_sql(view: str, column: str) -> str:
    """(key, rows) of the non-null values of a column, written identically
    wherever it recurs so that Spark reuses its shuffle."""
    col = _quote(column)
    return (f"SELECT {col} AS __key, count(1) AS __rows FROM {view} "
            f"WHERE {col} IS NOT NULL GROUP BY {col}")


def _rows_sql(layer: str, table: str, group: Sequence[Check], view: str) -> str:
    terms = []
    pairs = []
    for i, c in enumerate(group):
        hit = f"{_quote(c.column)} IS NULL" if c.kind == "not_null" else f"({c.predicate})"
        terms.append(f"count_if({hit}) AS c{i}")
        pairs.append(f"{_literal(c.name)}, c{i}")
    return (
        f"SELECT {_literal(layer)} AS layer, {_literal(table)} AS table_name, "
        f"s.check_name, CAST(s.violations AS BIGINT) AS violations "
        f"FROM (SELECT {', '.join(terms)} FROM {view}) t "
        f"LATERAL VIEW stack({len(group)}, {', '.join(pairs)}) s AS check_name, violations"
    )


def _one_sql(c: Check, views: Mapping[str, str]) -> str:
    view = views.get(c.table)
    if c.kind == "unique":
        body = f"SELECT count(1) AS n FROM ({_keys_sql(view, c.column)}) WHERE __rows > 1"
    elif c.kind == "accepted":
        col = _quote(c.column)
        allowed = ", ".join(_literal(v) for v in c.values)
        body = (f"SELECT count(1) AS n FROM (SELECT {col} FROM {view} "
                f"WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed}) GROUP BY {col})")
    elif c.kind in ("composite", "grain"):
        cols = ", ".join(_quote(x) for x in c.columns)
        where = " AND ".join(f"{_quote(x)} IS NOT NULL" for x in c.columns)
        where = f"WHERE {where} " if c.kind == "composite" else ""
        body = (f"SELECT count(1) AS n FROM (SELECT 1 FROM {view} {where}"
                f"GROUP BY {cols} HAVING count(1) > 1)")
    elif c.kind == "relationship":
        body = (f"SELECT coalesce(sum(k.__rows), 0) AS n FROM ({_keys_sql(view, c.column)}) k "
                f"LEFT ANTI JOIN ({_keys_sql(views[c.parent], c.parent_field)}) p "
                f"ON k.__key = p.__key")
    elif c.kind == "custom":
        body = f"SELECT count(1) AS n FROM {view}"
    else:
        raise ValueError(f"unknown check kind {c.kind}")
    return f"SELECT {_head(c)}, CAST(n AS BIGINT) AS violations FROM ({body})"


def count_violations(spark: SparkSession, checks: Sequence[Check],
                     relations: Mapping[str, DataFrame]) -> DataFrame:
    """One report row per check: (layer, table_name, check_name, violations).

    The relations (and each custom check's query) are registered as
    temporary views under names private to this call, the report is
    analysed as one statement, and the views are dropped again; the
    returned DataFrame keeps the analysed plan and does not need them.
    """
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    prefix = f"__vitrine_{uuid.uuid4().hex[:12]}_"
    views: dict[str, str] = {}
    created: list[str] = []

    def register(name: str, df: DataFrame) -> str:
        view = f"{prefix}{len(created)}"
        df.createOrReplaceTempView(view)
        created.append(view)
        return view

    try:
        for name in sorted({n for c in checks for n in (c.table, c.parent) if n and c.kind != "custom"}):
            views[name] = register(name, relations[name])
        statements = []
        row_groups: dict[tuple[str, str], list[Check]] = {}
        for c in checks:
            if c.kind in ("not_null", "rule"):
                row_groups.setdefault((c.layer, c.table), []).append(c)
            elif c.kind == "custom":
                statements.append(_one_sql(c, {c.table: register(c.name, c.query(relations))}))
            else:
                statements.append(_one_sql(c, views))
        for (layer, table), group in row_groups.items():
            statements.append(_rows_sql(layer, table, group, views[table]))
        return spark.sql("\nUNION ALL\n".join(statements))
    finally:
        for view in created:
            spark.catalog.dropTempView(view)


def collect_report(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Run the report once and return it as a small materialised DataFrame.

    The report has one row per declared check, so collecting it is bounded
    by the number of checks, not by the data.
    """
    rows = report.collect()
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def passed(report: DataFrame) -> bool:
    return report.where(F.col("violations") > 0).isEmpty()
