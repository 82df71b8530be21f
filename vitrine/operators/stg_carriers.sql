-- Silver view of carriers.
SELECT carrier_id, name, phone, make_timestamp(epoch_us(created_at)) AS created_at_utc
FROM carriers
