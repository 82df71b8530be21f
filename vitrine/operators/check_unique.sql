-- Non-null order numbers held by more than one order.
SELECT order_number, CAST(count(*) AS BIGINT) AS n_records
FROM shop_orders WHERE order_number IS NOT NULL
GROUP BY order_number HAVING count(*) > 1
