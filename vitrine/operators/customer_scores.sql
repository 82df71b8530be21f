-- Scores of paying customers per currency: 1 plus the whole fifths of customers strictly below.
WITH captured AS (SELECT order_id, sum(amount) AS revenue FROM payments WHERE status = 'captured' GROUP BY order_id HAVING sum(amount) > 0),
customers AS (
  SELECT o.user_id AS customer_key, o.currency, max((o.ordered_at AT TIME ZONE 'UTC')::DATE) AS last_order, count(*) AS orders,
    sum(c.revenue)::DECIMAL(38,2) AS revenue
  FROM shop_orders o JOIN captured c USING (order_id) WHERE o.ordered_at IS NOT NULL AND o.user_id IS NOT NULL GROUP BY o.user_id, o.currency
)
SELECT customer_key, currency, last_order, orders, revenue,
  (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY last_order) - 1) // count(*) OVER (PARTITION BY currency))::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY orders) - 1) // count(*) OVER (PARTITION BY currency))::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY revenue) - 1) // count(*) OVER (PARTITION BY currency))::INTEGER AS revenue_score
FROM customers
