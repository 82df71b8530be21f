-- Silver view of order lines (no timestamps).
SELECT order_id, variant_id, product_name, sku, unit_price, qty, discount, line_total
FROM order_items
