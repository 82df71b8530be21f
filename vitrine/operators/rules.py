"""Business rules on the Silver views.

Row rules return the keys of the violating rows (repeats kept).  A null
operand never violates them: a comparison with null is null, which a filter
drops and which does not make an OR true.  Predicates stay plain
comparisons so they reach the Parquet scan as pushed filters.  Grain rules
group nulls together.  Every row rule is also exposed as a predicate so the
check suite can count many rules in one scan of their table.  The
predicates are SQL text so the same definition serves the rule queries and
the suite's single report statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.checks import check_grain


def _violations(df: DataFrame, predicate: Column, keys: tuple[str, ...]) -> DataFrame:
    return df.where(predicate).select(*keys)


# Row predicates as SQL, one per rule; true means the row violates.
RULE_PREDICATES: dict[str, str] = {
    "check_cart_qty_positive": "qty <= 0",
    "check_movement_nonzero": "quantity_delta = 0",
    "check_inventory_nonnegative": "quantity_on_hand < 0 OR quantity_reserved < 0",
    "check_order_item_limits":
        "qty <= 0 OR unit_price < 0 OR line_total < 0 OR discount < 0 OR discount > 1",
    "check_order_values_nonnegative":
        "subtotal < 0 OR discount_total < 0 OR shipping_total < 0 OR grand_total < 0",
    "check_payment_nonnegative": "amount < 0",
    "check_price_nonnegative": "price < 0",
    "check_shipment_chronology":
        "shipped_at_utc IS NOT NULL AND delivered_at_utc IS NOT NULL"
        " AND delivered_at_utc < shipped_at_utc",
}


def rule_predicate(name: str) -> Column:
    """The violation predicate of a row rule as a column expression."""
    return F.expr(RULE_PREDICATES[name])


def check_cart_items_grain(stg_cart_items: DataFrame) -> DataFrame:
    """Cart and variant pairs on more than one cart line."""
    return check_grain(stg_cart_items, ("cart_id", "variant_id"))


def check_order_items_grain(stg_order_items: DataFrame) -> DataFrame:
    """Order and variant pairs on more than one order line, nulls equal."""
    return check_grain(stg_order_items, ("order_id", "variant_id"))


def check_image_sort_unique(stg_product_images: DataFrame) -> DataFrame:
    """Product and sort position pairs held by more than one image."""
    return check_grain(stg_product_images, ("product_id", "sort_order"))


def check_cart_qty_positive(stg_cart_items: DataFrame) -> DataFrame:
    """Cart lines with zero or negative quantity."""
    return _violations(stg_cart_items, rule_predicate("check_cart_qty_positive"), ("cart_id", "variant_id"))


def check_movement_nonzero(stg_inventory_movements: DataFrame) -> DataFrame:
    """Ledger entries whose quantity change is zero."""
    return _violations(stg_inventory_movements, rule_predicate("check_movement_nonzero"), ("movement_id",))


def check_inventory_nonnegative(stg_inventory: DataFrame) -> DataFrame:
    """Stock rows with a negative on-hand or reserved quantity."""
    return _violations(stg_inventory, rule_predicate("check_inventory_nonnegative"), ("variant_id",))


def check_order_item_limits(stg_order_items: DataFrame) -> DataFrame:
    """Lines with qty <= 0, a negative price or total, or a discount outside [0, 1]."""
    return _violations(stg_order_items, rule_predicate("check_order_item_limits"), ("order_id", "variant_id"))


def check_order_values_nonnegative(stg_orders: DataFrame) -> DataFrame:
    """Orders with a negative subtotal, discount, shipping or grand total."""
    return _violations(stg_orders, rule_predicate("check_order_values_nonnegative"), ("order_id",))


def check_payment_nonnegative(stg_payments: DataFrame) -> DataFrame:
    """Payments with a negative amount; zero is allowed."""
    return _violations(stg_payments, rule_predicate("check_payment_nonnegative"), ("payment_id",))


def check_price_nonnegative(stg_product_variants: DataFrame) -> DataFrame:
    """Variants with a negative price, active or not."""
    return _violations(stg_product_variants, rule_predicate("check_price_nonnegative"), ("variant_id",))


def check_shipment_chronology(stg_shipments: DataFrame) -> DataFrame:
    """Shipments delivered strictly before they were shipped; equal times pass."""
    return _violations(stg_shipments, rule_predicate("check_shipment_chronology"), ("shipment_id",))
