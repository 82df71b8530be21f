-- Product dimension: one row per variant with its product and direct category.
SELECT v.variant_id AS product_key, v.product_id, v.sku, p.name AS product_name,
       v.name AS variant_name, p.category_id, c.name AS category_name,
       v.price AS list_price, v.currency, p.is_active AS product_is_active,
       v.is_active AS variant_is_active
FROM product_variants v
LEFT JOIN products p ON v.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
