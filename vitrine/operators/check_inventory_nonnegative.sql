-- Stock rows with a negative on-hand or reserved quantity.
SELECT variant_id FROM inventory WHERE quantity_on_hand < 0 OR quantity_reserved < 0
