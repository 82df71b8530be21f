-- Row count of every source table, by name.
SELECT table_name, row_count FROM (
  SELECT 'carriers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM carriers
  UNION ALL SELECT 'categories', count(*) FROM categories
  UNION ALL SELECT 'inventory', count(*) FROM inventory
  UNION ALL SELECT 'inventory_movements', count(*) FROM inventory_movements
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'order_status_history', count(*) FROM order_status_history
  UNION ALL SELECT 'payments', count(*) FROM payments
  UNION ALL SELECT 'product_variants', count(*) FROM product_variants
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'shipments', count(*) FROM shipments
  UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
  UNION ALL SELECT 'users', count(*) FROM users
) ORDER BY table_name
