-- Silver view of users: columns as stored, timestamps as UTC wall-clock time.
SELECT user_id, email, first_name, last_name, company_name, phone, is_active,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc,
       make_timestamp(epoch_us(deleted_at)) AS deleted_at_utc
FROM users
