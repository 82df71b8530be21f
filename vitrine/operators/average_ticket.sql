-- Recognized revenue per paid order, rounded half away from zero to cents.
WITH fct_orders AS (
  SELECT o.order_id,
         CAST(strftime(CAST(make_timestamp(epoch_us(o.ordered_at)) AS DATE), '%Y%m%d') AS BIGINT) AS date_key,
         o.user_id AS customer_key, o.order_number, o.status, o.currency,
         o.subtotal, o.discount_total, o.shipping_total, o.grand_total,
         CAST(coalesce(p.recognized_revenue, 0) AS DECIMAL(38,2)) AS recognized_revenue,
         CAST(coalesce(p.refunded_amount, 0) AS DECIMAL(38,2)) AS refunded_amount,
         CAST(coalesce(p.payment_count, 0) AS BIGINT) AS payment_count,
         CAST(coalesce(p.captured_payment_count, 0) AS BIGINT) AS captured_payment_count,
         CAST(coalesce(p.refunded_payment_count, 0) AS BIGINT) AS refunded_payment_count
  FROM shop_orders o
  LEFT JOIN (
    SELECT order_id,
           sum(CASE WHEN status = 'captured' THEN amount END) AS recognized_revenue,
           sum(CASE WHEN status = 'refunded' THEN amount END) AS refunded_amount,
           count(*) AS payment_count,
           count(*) FILTER (WHERE status = 'captured') AS captured_payment_count,
           count(*) FILTER (WHERE status = 'refunded') AS refunded_payment_count
    FROM payments GROUP BY order_id
  ) p ON o.order_id = p.order_id
),
g AS (
  SELECT currency, CAST(date_trunc('month', make_date(CAST(date_key // 10000 AS BIGINT), CAST((date_key // 100) % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT))) AS DATE) AS period_start,
         sum(recognized_revenue) AS revenue,
         count(*) FILTER (WHERE recognized_revenue > 0) AS paid
  FROM fct_orders GROUP BY ALL
)
SELECT currency, period_start,
       CASE WHEN paid > 0 THEN CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + paid) // (2 * paid)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS average_ticket
FROM g
