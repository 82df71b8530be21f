-- Silver view of the stock ledger.
SELECT movement_id, variant_id, quantity_delta, reason, order_id,
       make_timestamp(epoch_us(created_at)) AS created_at_utc
FROM inventory_movements
