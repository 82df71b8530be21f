-- Silver view of shipments.
SELECT shipment_id, order_id, carrier_id, tracking_number,
       make_timestamp(epoch_us(shipped_at)) AS shipped_at_utc,
       make_timestamp(epoch_us(delivered_at)) AS delivered_at_utc,
       make_timestamp(epoch_us(created_at)) AS created_at_utc
FROM shipments
