-- Carts, conversions and abandoned value per variant.
WITH lines AS (SELECT i.variant_id, i.cart_id, i.qty, c.status FROM cart_items i JOIN carts c ON c.cart_id = i.cart_id),
counts AS (
  SELECT variant_id, count(DISTINCT cart_id) AS carts,
    count(DISTINCT cart_id) FILTER (status = 'converted') AS converted_carts,
    count(DISTINCT cart_id) FILTER (status = 'abandoned') AS abandoned_carts,
    CAST(coalesce(sum(qty) FILTER (status = 'abandoned'), 0) AS BIGINT) AS abandoned_units
  FROM lines GROUP BY variant_id
)
SELECT variant_id, carts, converted_carts, abandoned_carts,
  abandoned_carts::DOUBLE / nullif(abandoned_carts + converted_carts, 0) AS abandonment_rate,
  abandoned_units, CAST(abandoned_units * v.price AS DECIMAL(38, 2)) AS abandoned_value, v.currency
FROM counts LEFT JOIN product_variants v USING (variant_id)
