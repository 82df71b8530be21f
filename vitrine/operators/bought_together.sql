-- Pairs of products in the same paid order.
WITH baskets AS (
  SELECT DISTINCT i.order_id, v.product_id FROM order_items i JOIN product_variants v ON v.variant_id = i.variant_id
  WHERE i.order_id IN (SELECT order_id FROM shop_orders) AND i.order_id IN (SELECT order_id FROM payments WHERE status = 'captured')
), sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
