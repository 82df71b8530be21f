-- The order placed from each converted cart: same second, a common variant, the same user.
WITH held AS (SELECT DISTINCT cart_id, variant_id FROM cart_items), sold AS (SELECT DISTINCT order_id, variant_id FROM order_items),
fits AS (
  SELECT c.cart_id, o.order_id, (SELECT count(*) FROM held h JOIN sold s USING (variant_id) WHERE h.cart_id = c.cart_id AND s.order_id = o.order_id) AS bought
  FROM carts c JOIN shop_orders o ON date_trunc('second', o.ordered_at) = date_trunc('second', c.updated_at) AND (c.user_id IS NULL OR c.user_id = o.user_id)
  WHERE c.status = 'converted'
), best AS (SELECT * FROM fits WHERE bought > 0 QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY bought DESC, order_id) = 1)
SELECT c.cart_id, b.order_id, CASE WHEN b.order_id IS NOT NULL THEN (epoch_us(c.updated_at) - epoch_us(c.created_at)) // 1000000 END AS seconds_to_order,
  b.bought AS variants_bought, (SELECT count(*) FROM held h WHERE h.cart_id = b.cart_id) - b.bought AS variants_dropped,
  (SELECT count(*) FROM sold s WHERE s.order_id = b.order_id) - b.bought AS variants_added
FROM carts c LEFT JOIN best b USING (cart_id) WHERE c.status = 'converted'
