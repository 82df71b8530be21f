-- Lines with qty <= 0, a negative price or total, or a discount outside [0, 1].
SELECT order_id, variant_id FROM order_items
WHERE qty <= 0 OR unit_price < 0 OR line_total < 0 OR discount < 0 OR discount > 1
