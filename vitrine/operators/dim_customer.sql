-- Customer dimension: one row per account, no personal data.
SELECT user_id AS customer_key, is_active,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       deleted_at IS NOT NULL AS is_deleted
FROM users
