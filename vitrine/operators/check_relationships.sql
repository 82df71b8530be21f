-- Orders whose non-null user id matches no user.
SELECT o.order_id, o.user_id FROM shop_orders o
WHERE o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = o.user_id)
