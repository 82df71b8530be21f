-- Order and variant pairs on more than one line, nulls grouped together.
SELECT order_id, variant_id, CAST(count(*) AS BIGINT) AS n_records
FROM order_items GROUP BY order_id, variant_id HAVING count(*) > 1
