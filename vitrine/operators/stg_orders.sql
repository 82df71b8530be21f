-- Silver view of the shop's orders table.
SELECT order_id, user_id, order_number, status, currency, subtotal, discount_total,
       shipping_total, grand_total, ship_name, ship_line1, ship_city, ship_region,
       ship_postal_code, ship_country_code,
       make_timestamp(epoch_us(ordered_at)) AS ordered_at_utc,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc
FROM shop_orders
