-- Payments with a negative amount.
SELECT payment_id FROM payments WHERE amount < 0
