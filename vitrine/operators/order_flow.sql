-- Moves between statuses per UTC month, with the waiting time of half and nine in ten of them.
WITH changes AS (SELECT DISTINCT ON (history_id) * FROM order_status_history),
moves AS (
  SELECT order_id, lag(status) OVER log AS from_status, status AS to_status, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS month_start,
    epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER log AS waited
  FROM changes WINDOW log AS (PARTITION BY order_id ORDER BY changed_at, history_id)
)
SELECT from_status, to_status, month_start, count(*) AS moves, count(DISTINCT order_id) AS orders,
  quantile_disc(waited, 0.5) / 3600000000.0::DOUBLE AS median_hours, quantile_disc(waited, 0.9) / 3600000000.0::DOUBLE AS p90_hours
FROM moves GROUP BY from_status, to_status, month_start
