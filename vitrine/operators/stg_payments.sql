-- Silver view of payments.
SELECT payment_id, order_id, amount, currency, provider, provider_ref, status,
       make_timestamp(epoch_us(created_at)) AS created_at_utc
FROM payments
