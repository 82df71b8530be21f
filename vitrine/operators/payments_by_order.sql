-- Payments reduced to one row per order.
SELECT order_id,
       CAST(coalesce(sum(CASE WHEN status = 'captured' THEN amount END), 0) AS DECIMAL(38,2)) AS recognized_revenue,
       CAST(coalesce(sum(CASE WHEN status = 'refunded' THEN amount END), 0) AS DECIMAL(38,2)) AS refunded_amount,
       CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(*) FILTER (WHERE status = 'captured') AS BIGINT) AS captured_payment_count,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_payment_count
FROM payments
GROUP BY order_id
