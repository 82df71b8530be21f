-- Source orders whose grand total differs from subtotal - discount + shipping.
SELECT order_id FROM shop_orders
WHERE grand_total <> CAST(subtotal AS DECIMAL(38,2)) - discount_total + shipping_total
