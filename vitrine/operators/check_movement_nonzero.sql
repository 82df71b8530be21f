-- Ledger entries with a zero quantity change.
SELECT movement_id FROM inventory_movements WHERE quantity_delta = 0
