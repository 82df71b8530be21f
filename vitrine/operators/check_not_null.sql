-- Orders whose order number is null.
SELECT order_id FROM shop_orders WHERE order_number IS NULL
