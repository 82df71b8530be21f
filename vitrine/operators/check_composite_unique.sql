-- Order and variant pairs held by more than one row of the line fact (null parts skipped).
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
fct_order_items AS (
  SELECT i.order_id, o.date_key, o.customer_key, i.variant_id AS product_key, o.status, o.currency,
         o.captured_payment_count > 0 AS has_captured_payment,
         i.unit_price, CAST(i.qty AS BIGINT) AS qty, i.discount, i.line_total
  FROM order_items i JOIN fct_orders o ON i.order_id = o.order_id
)
SELECT order_id, product_key, CAST(count(*) AS BIGINT) AS n_records
FROM fct_order_items WHERE order_id IS NOT NULL AND product_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
