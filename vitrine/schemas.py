"""Declared schemas: the shop's source tables, the landing contract and Gold.

The source schemas describe the operational database as extracted.  Bronze
keeps whatever the source stores; these declarations are used to build
empty tables, to type landing snapshots and to document the data model.
Gold schemas are contracts: a Gold table is published only when its column
names, order and types equal the contract (nullability is checked by the
not-null checks instead).
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
FLAG = T.BooleanType()
TS = T.TimestampType()
TS_UTC = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
SUMMED_MONEY = T.DecimalType(38, 2)
FRACTION = T.DecimalType(4, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source tables, columns in stored order.  ``password_hash`` is a credential
# and never leaves the source; ``products.search`` is a generated column the
# source may or may not carry.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", ID), ("email", TEXT), ("first_name", TEXT), ("last_name", TEXT),
        ("company_name", TEXT), ("phone", TEXT), ("password_hash", TEXT),
        ("is_active", FLAG), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
    ),
    "addresses": _struct(
        ("address_id", ID), ("user_id", ID), ("label", TEXT), ("line1", TEXT),
        ("line2", TEXT), ("city", TEXT), ("region", TEXT), ("postal_code", TEXT),
        ("country_code", TEXT), ("is_default_shipping", FLAG),
        ("is_default_billing", FLAG), ("created_at", TS), ("updated_at", TS),
    ),
    "categories": _struct(
        ("category_id", ID), ("parent_category_id", ID), ("name", TEXT),
        ("slug", TEXT), ("description", TEXT), ("created_at", TS), ("updated_at", TS),
    ),
    "products": _struct(
        ("product_id", ID), ("category_id", ID), ("name", TEXT), ("slug", TEXT),
        ("description", TEXT), ("attributes", TEXT), ("is_active", FLAG),
        ("created_at", TS), ("updated_at", TS), ("deleted_at", TS),
    ),
    "product_variants": _struct(
        ("variant_id", ID), ("product_id", ID), ("sku", TEXT), ("name", TEXT),
        ("price", MONEY), ("currency", TEXT), ("attributes", TEXT),
        ("is_active", FLAG), ("created_at", TS), ("updated_at", TS),
    ),
    "product_images": _struct(
        ("image_id", ID), ("product_id", ID), ("url", TEXT), ("alt_text", TEXT),
        ("sort_order", INT), ("created_at", TS),
    ),
    "inventory": _struct(
        ("variant_id", ID), ("quantity_on_hand", INT), ("quantity_reserved", INT),
        ("updated_at", TS),
    ),
    "carriers": _struct(
        ("carrier_id", ID), ("name", TEXT), ("phone", TEXT), ("created_at", TS),
    ),
    "carts": _struct(
        ("cart_id", ID), ("user_id", ID), ("session_token", TEXT), ("status", TEXT),
        ("created_at", TS), ("updated_at", TS),
    ),
    "cart_items": _struct(
        ("cart_id", ID), ("variant_id", ID), ("qty", INT), ("created_at", TS),
        ("updated_at", TS),
    ),
    "shop_orders": _struct(
        ("order_id", ID), ("user_id", ID), ("order_number", TEXT), ("status", TEXT),
        ("currency", TEXT), ("subtotal", MONEY), ("discount_total", MONEY),
        ("shipping_total", MONEY), ("grand_total", MONEY), ("ship_name", TEXT),
        ("ship_line1", TEXT), ("ship_city", TEXT), ("ship_region", TEXT),
        ("ship_postal_code", TEXT), ("ship_country_code", TEXT),
        ("ordered_at", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "order_items": _struct(
        ("order_id", ID), ("variant_id", ID), ("product_name", TEXT), ("sku", TEXT),
        ("unit_price", MONEY), ("qty", INT), ("discount", FRACTION),
        ("line_total", MONEY),
    ),
    "order_status_history": _struct(
        ("history_id", ID), ("order_id", ID), ("status", TEXT), ("note", TEXT),
        ("changed_at", TS),
    ),
    "payments": _struct(
        ("payment_id", ID), ("order_id", ID), ("amount", MONEY), ("currency", TEXT),
        ("provider", TEXT), ("provider_ref", TEXT), ("status", TEXT),
        ("created_at", TS),
    ),
    "shipments": _struct(
        ("shipment_id", ID), ("order_id", ID), ("carrier_id", ID),
        ("tracking_number", TEXT), ("shipped_at", TS), ("delivered_at", TS),
        ("created_at", TS),
    ),
    "inventory_movements": _struct(
        ("movement_id", ID), ("variant_id", ID), ("quantity_delta", INT),
        ("reason", TEXT), ("order_id", ID), ("created_at", TS),
    ),
}

# The twelve tables every shop extract carries, and four that some extracts
# add (addresses, images and carts).  Jobs load the optional ones when present.
CORE_SOURCE_TABLES: tuple[str, ...] = (
    "users", "categories", "products", "product_variants", "inventory", "carriers",
    "shop_orders", "order_items", "payments", "shipments", "order_status_history",
    "inventory_movements",
)
OPTIONAL_SOURCE_TABLES: tuple[str, ...] = ("addresses", "product_images", "carts", "cart_items")

# Columns that never leave the source.
SENSITIVE_COLUMNS: dict[str, tuple[str, ...]] = {"users": ("password_hash",)}

# Columns the landing contract omits besides the credentials.
LANDING_OMITTED: dict[str, tuple[str, ...]] = {"products": ("search",)}


def landing_schema(table: str) -> T.StructType:
    """The landing contract of a source table: money and fractions as double,
    timestamps as timestamps, everything else as stored, credentials omitted."""
    omitted = set(SENSITIVE_COLUMNS.get(table, ())) | set(LANDING_OMITTED.get(table, ()))
    fields = []
    for f in SOURCE_SCHEMAS[table].fields:
        if f.name in omitted:
            continue
        dtype = T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


GOLD_CONTRACTS: dict[str, T.StructType] = {
    "dim_customer": _struct(
        ("customer_key", ID), ("is_active", FLAG), ("created_at_utc", TS_UTC),
        ("is_deleted", FLAG),
    ),
    "dim_date": _struct(
        ("date_key", ID), ("full_date", T.DateType()), ("day_of_month", INT),
        ("day_of_week", INT), ("week_of_year", INT), ("month_number", INT),
        ("month_name", TEXT), ("quarter_number", INT), ("year_number", INT),
    ),
    "dim_product": _struct(
        ("product_key", ID), ("product_id", ID), ("sku", TEXT), ("product_name", TEXT),
        ("variant_name", TEXT), ("category_id", ID), ("category_name", TEXT),
        ("list_price", MONEY), ("currency", TEXT), ("product_is_active", FLAG),
        ("variant_is_active", FLAG),
    ),
    "fct_orders": _struct(
        ("order_id", ID), ("date_key", ID), ("customer_key", ID), ("order_number", TEXT),
        ("status", TEXT), ("currency", TEXT), ("subtotal", MONEY),
        ("discount_total", MONEY), ("shipping_total", MONEY), ("grand_total", MONEY),
        ("recognized_revenue", SUMMED_MONEY), ("refunded_amount", SUMMED_MONEY),
        ("payment_count", ID), ("captured_payment_count", ID),
        ("refunded_payment_count", ID),
    ),
    "fct_order_items": _struct(
        ("order_id", ID), ("date_key", ID), ("customer_key", ID), ("product_key", ID),
        ("status", TEXT), ("currency", TEXT), ("has_captured_payment", FLAG),
        ("unit_price", MONEY), ("qty", ID), ("discount", FRACTION), ("line_total", MONEY),
    ),
}

GOLD_TABLES: tuple[str, ...] = tuple(GOLD_CONTRACTS)
