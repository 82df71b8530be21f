-- Paying customers per cohort and months since it.
WITH months AS (
  SELECT DISTINCT o.user_id, date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month
  FROM shop_orders o JOIN (SELECT order_id FROM payments WHERE status = 'captured' GROUP BY order_id HAVING sum(amount) > 0) p
    ON p.order_id = o.order_id
  WHERE o.ordered_at IS NOT NULL AND o.user_id IN (SELECT user_id FROM users)
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS customers, any_value(cohort_size) AS cohort_size,
  count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
