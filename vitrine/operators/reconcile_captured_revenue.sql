-- Currencies whose Gold revenue differs from captured payments.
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
g AS (SELECT currency, sum(recognized_revenue) AS r FROM fct_orders WHERE currency IS NOT NULL GROUP BY currency),
p AS (SELECT currency, sum(amount) AS a FROM payments WHERE status = 'captured' AND currency IS NOT NULL GROUP BY currency)
SELECT coalesce(g.currency, p.currency) AS currency
FROM g FULL JOIN p ON g.currency = p.currency
WHERE coalesce(g.r, 0) <> coalesce(p.a, 0)
