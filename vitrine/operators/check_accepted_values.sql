-- Order statuses outside the accepted list, with their counts.
SELECT status, CAST(count(*) AS BIGINT) AS n_records
FROM shop_orders
WHERE status IS NOT NULL
  AND status NOT IN ('pending', 'paid', 'processing', 'shipped', 'delivered', 'cancelled')
GROUP BY status
