-- Monthly sales scorecard per currency.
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
),
o AS (
  SELECT currency, CAST(date_trunc('month', make_date(CAST(date_key // 10000 AS BIGINT), CAST((date_key // 100) % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT))) AS DATE) AS period_start,
         CAST(sum(recognized_revenue) AS DECIMAL(38,2)) AS recognized_revenue,
         CAST(count(*) FILTER (WHERE recognized_revenue > 0) AS BIGINT) AS paid_orders
  FROM fct_orders GROUP BY ALL
),
l AS (
  SELECT currency, CAST(date_trunc('month', make_date(CAST(date_key // 10000 AS BIGINT), CAST((date_key // 100) % 100 AS BIGINT), CAST(date_key % 100 AS BIGINT))) AS DATE) AS period_start,
         CAST(sum(line_total) AS DECIMAL(38,2)) AS merchandise_revenue,
         CAST(sum(qty) AS BIGINT) AS units_sold
  FROM fct_order_items WHERE has_captured_payment GROUP BY ALL
)
SELECT coalesce(o.currency, l.currency) AS currency,
       coalesce(o.period_start, l.period_start) AS period_start,
       o.recognized_revenue, o.paid_orders,
       CASE WHEN o.paid_orders > 0 THEN CAST(CAST(sign(CAST(o.recognized_revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(o.recognized_revenue * 100 AS HUGEINT)) + o.paid_orders) // (2 * o.paid_orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS average_ticket,
       coalesce(l.merchandise_revenue, 0) AS merchandise_revenue,
       coalesce(l.units_sold, 0) AS units_sold
FROM o FULL JOIN l ON o.currency IS NOT DISTINCT FROM l.currency AND o.period_start IS NOT DISTINCT FROM l.period_start
