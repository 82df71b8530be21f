-- Silver view of inventory.
SELECT variant_id, quantity_on_hand, quantity_reserved,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc
FROM inventory
