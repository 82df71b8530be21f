-- Orders with a negative subtotal, discount, shipping or grand total.
SELECT order_id FROM shop_orders
WHERE subtotal < 0 OR discount_total < 0 OR shipping_total < 0 OR grand_total < 0
