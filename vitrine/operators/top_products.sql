-- Ten product names with the largest summed line totals, ties by name.
SELECT p.name AS product_name, CAST(sum(i.line_total) AS DECIMAL(38,2)) AS revenue
FROM order_items i
JOIN product_variants v ON i.variant_id = v.variant_id
JOIN products p ON v.product_id = p.product_id
GROUP BY p.name
ORDER BY revenue DESC, product_name ASC NULLS LAST
LIMIT 10
