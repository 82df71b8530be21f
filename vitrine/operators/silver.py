"""Silver models: one conformed view per Bronze table.

A Silver model keeps the source's grain and natural keys.  Listed columns
pass through in order, then every timestamp ``x`` follows as ``x_utc``: the
same instant as UTC wall-clock time without zone, whatever the session
zone.  Nothing is filtered, trimmed, re-cased, deduplicated or cast, and
soft-deleted rows stay.  Each model is a single projection, so Catalyst
inlines it into whatever reads it and prunes unused columns at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.time import utc_wall_clock


@dataclass(frozen=True)
class SilverModel:
    name: str
    source: str
    columns: tuple[str, ...]
    timestamps: tuple[str, ...]
    # Columns the source may lack; they become typed nulls.
    optional: tuple[tuple[str, T.DataType], ...] = ()


SILVER_MODELS: dict[str, SilverModel] = {m.name: m for m in (
    SilverModel("stg_users", "users",
                ("user_id", "email", "first_name", "last_name", "company_name", "phone",
                 "is_active"),
                ("created_at", "updated_at", "deleted_at")),
    SilverModel("stg_addresses", "addresses",
                ("address_id", "user_id", "label", "line1", "line2", "city", "region",
                 "postal_code", "country_code", "is_default_shipping", "is_default_billing"),
                ("created_at", "updated_at")),
    SilverModel("stg_categories", "categories",
                ("category_id", "parent_category_id", "name", "slug", "description"),
                ("created_at", "updated_at")),
    SilverModel("stg_products", "products",
                ("product_id", "category_id", "name", "slug", "description", "attributes",
                 "is_active", "search"),
                ("created_at", "updated_at", "deleted_at"),
                optional=(("search", T.StringType()),)),
    SilverModel("stg_product_variants", "product_variants",
                ("variant_id", "product_id", "sku", "name", "price", "currency", "attributes",
                 "is_active"),
                ("created_at", "updated_at")),
    SilverModel("stg_product_images", "product_images",
                ("image_id", "product_id", "url", "alt_text", "sort_order"),
                ("created_at",)),
    SilverModel("stg_inventory", "inventory",
                ("variant_id", "quantity_on_hand", "quantity_reserved"),
                ("updated_at",)),
    SilverModel("stg_carriers", "carriers", ("carrier_id", "name", "phone"), ("created_at",)),
    SilverModel("stg_carts", "carts", ("cart_id", "user_id", "session_token", "status"),
                ("created_at", "updated_at")),
    SilverModel("stg_cart_items", "cart_items", ("cart_id", "variant_id", "qty"),
                ("created_at", "updated_at")),
    SilverModel("stg_orders", "shop_orders",
                ("order_id", "user_id", "order_number", "status", "currency", "subtotal",
                 "discount_total", "shipping_total", "grand_total", "ship_name", "ship_line1",
                 "ship_city", "ship_region", "ship_postal_code", "ship_country_code"),
                ("ordered_at", "created_at", "updated_at")),
    SilverModel("stg_order_items", "order_items",
                ("order_id", "variant_id", "product_name", "sku", "unit_price", "qty",
                 "discount", "line_total"),
                ()),
    SilverModel("stg_order_status_history", "order_status_history",
                ("history_id", "order_id", "status", "note"), ("changed_at",)),
    SilverModel("stg_payments", "payments",
                ("payment_id", "order_id", "amount", "currency", "provider", "provider_ref",
                 "status"),
                ("created_at",)),
    SilverModel("stg_shipments", "shipments",
                ("shipment_id", "order_id", "carrier_id", "tracking_number"),
                ("shipped_at", "delivered_at", "created_at")),
    SilverModel("stg_inventory_movements", "inventory_movements",
                ("movement_id", "variant_id", "quantity_delta", "reason", "order_id"),
                ("created_at",)),
)}

SILVER_BY_SOURCE: dict[str, str] = {m.source: m.name for m in SILVER_MODELS.values()}


def conform(df: DataFrame, model: SilverModel) -> DataFrame:
    """Apply a Silver model to its Bronze table."""
    present = set(df.columns)
    optional = dict(model.optional)
    cols = []
    for c in model.columns:
        if c in present:
            cols.append(F.col(c))
        elif c in optional:
            cols.append(F.lit(None).cast(optional[c]).alias(c))
        else:
            raise ValueError(f"{model.source} has no column {c}")
    for ts in model.timestamps:
        if ts in present:
            cols.append(utc_wall_clock(df, ts).alias(f"{ts}_utc"))
        else:
            raise ValueError(f"{model.source} has no column {ts}")
    return df.select(*cols)


def stg_users(users: DataFrame) -> DataFrame:
    return conform(users, SILVER_MODELS["stg_users"])


def stg_addresses(addresses: DataFrame) -> DataFrame:
    return conform(addresses, SILVER_MODELS["stg_addresses"])


def stg_categories(categories: DataFrame) -> DataFrame:
    return conform(categories, SILVER_MODELS["stg_categories"])


def stg_products(products: DataFrame) -> DataFrame:
    return conform(products, SILVER_MODELS["stg_products"])


def stg_product_variants(product_variants: DataFrame) -> DataFrame:
    return conform(product_variants, SILVER_MODELS["stg_product_variants"])


def stg_product_images(product_images: DataFrame) -> DataFrame:
    return conform(product_images, SILVER_MODELS["stg_product_images"])


def stg_inventory(inventory: DataFrame) -> DataFrame:
    return conform(inventory, SILVER_MODELS["stg_inventory"])


def stg_carriers(carriers: DataFrame) -> DataFrame:
    return conform(carriers, SILVER_MODELS["stg_carriers"])


def stg_carts(carts: DataFrame) -> DataFrame:
    return conform(carts, SILVER_MODELS["stg_carts"])


def stg_cart_items(cart_items: DataFrame) -> DataFrame:
    return conform(cart_items, SILVER_MODELS["stg_cart_items"])


def stg_orders(orders: DataFrame) -> DataFrame:
    return conform(orders, SILVER_MODELS["stg_orders"])


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return conform(order_items, SILVER_MODELS["stg_order_items"])


def stg_order_status_history(order_status_history: DataFrame) -> DataFrame:
    return conform(order_status_history, SILVER_MODELS["stg_order_status_history"])


def stg_payments(payments: DataFrame) -> DataFrame:
    return conform(payments, SILVER_MODELS["stg_payments"])


def stg_shipments(shipments: DataFrame) -> DataFrame:
    return conform(shipments, SILVER_MODELS["stg_shipments"])


def stg_inventory_movements(inventory_movements: DataFrame) -> DataFrame:
    return conform(inventory_movements, SILVER_MODELS["stg_inventory_movements"])
