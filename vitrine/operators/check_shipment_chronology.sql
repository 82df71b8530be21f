-- Shipments delivered strictly before they were shipped.
SELECT shipment_id FROM shipments
WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL AND delivered_at < shipped_at
