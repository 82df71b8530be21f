-- Every check that an order fails with its own row, a line, a payment or a shipment.
WITH found(order_id, check_name) AS (
  SELECT order_id, 'check_not_null' FROM shop_orders WHERE order_number IS NULL OR user_id IS NULL OR ordered_at IS NULL
  UNION SELECT order_id, 'check_not_null' FROM shipments WHERE carrier_id IS NULL
  UNION SELECT order_id, 'check_unique' FROM shop_orders
    WHERE order_number IN (SELECT order_number FROM shop_orders GROUP BY order_number HAVING count(*) > 1)
  UNION SELECT order_id, 'check_accepted_values' FROM shop_orders
    WHERE status NOT IN ('pending', 'paid', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION SELECT order_id, 'check_accepted_values' FROM payments
    WHERE provider NOT IN ('card', 'paypal', 'bank_transfer')
       OR status NOT IN ('pending', 'authorized', 'captured', 'failed', 'refunded')
  UNION SELECT order_id, 'check_relationships' FROM shop_orders o
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id)
  UNION SELECT order_id, 'check_relationships' FROM order_items i
    WHERE variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants v WHERE v.variant_id = i.variant_id)
  UNION SELECT order_id, 'check_relationships' FROM shipments s
    WHERE carrier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carriers c WHERE c.carrier_id = s.carrier_id)
  UNION SELECT order_id, 'check_order_values_nonnegative' FROM shop_orders
    WHERE least(subtotal, discount_total, shipping_total, grand_total) < 0
  UNION SELECT order_id, 'check_order_item_limits' FROM order_items
    WHERE qty <= 0 OR least(unit_price, line_total, discount) < 0 OR discount > 1
  UNION SELECT order_id, 'check_payment_nonnegative' FROM payments WHERE amount < 0
  UNION SELECT order_id, 'check_shipment_chronology' FROM shipments WHERE delivered_at < shipped_at
  UNION SELECT order_id, 'check_order_items_grain' FROM order_items GROUP BY order_id, variant_id HAVING count(*) > 1
  UNION SELECT order_id, 'reconcile_order_totals' FROM shop_orders
    WHERE grand_total <> subtotal - discount_total + shipping_total
  UNION SELECT o.order_id, 'reconcile_item_totals' FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
    GROUP BY o.order_id, subtotal, discount_total
    HAVING abs(sum(line_total) - (subtotal - discount_total)) > 0.01 * count(*)
  UNION SELECT order_id, 'check_currencies' FROM shop_orders
    WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}')
  UNION SELECT order_id, 'check_currencies' FROM payments
    WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}')
  UNION SELECT o.order_id, 'check_currencies' FROM shop_orders o JOIN payments p ON p.order_id = o.order_id
    WHERE p.currency <> o.currency
)
SELECT order_id, check_name FROM found WHERE order_id IN (SELECT order_id FROM shop_orders)
