-- Each order's latest status from the deduplicated change log.
WITH d AS (SELECT DISTINCT history_id, order_id, status, changed_at FROM order_status_history)
SELECT order_id,
       arg_max(status, (changed_at, history_id)) AS status,
       make_timestamp(epoch_us(max(changed_at))) AS changed_at,
       CAST(count(DISTINCT history_id) AS BIGINT) AS n_changes
FROM d GROUP BY order_id
