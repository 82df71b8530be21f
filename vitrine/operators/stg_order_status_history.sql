-- Silver view of the status-change log.
SELECT history_id, order_id, status, note, make_timestamp(epoch_us(changed_at)) AS changed_at_utc
FROM order_status_history
