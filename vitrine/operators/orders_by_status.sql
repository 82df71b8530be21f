-- Orders per status, largest first.
SELECT status, CAST(count(*) AS BIGINT) AS order_count
FROM shop_orders GROUP BY status ORDER BY order_count DESC, status ASC NULLS FIRST
