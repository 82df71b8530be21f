-- Sales per currency for every selection of month, category and country.
WITH lines AS (
  SELECT o.currency, date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS period_start, p.category_id, o.ship_country_code AS country,
    o.order_id, o.user_id, i.qty, i.line_total
  FROM order_items i JOIN shop_orders o USING (order_id)
  LEFT JOIN product_variants v USING (variant_id) LEFT JOIN products p USING (product_id)
  WHERE o.order_id IN (SELECT order_id FROM payments WHERE status = 'captured')
)
SELECT currency, coalesce(nullif(concat_ws('+', CASE WHEN grouping(period_start) = 0 THEN 'period_start' END,
    CASE WHEN grouping(category_id) = 0 THEN 'category_id' END, CASE WHEN grouping(country) = 0 THEN 'country' END), ''), 'total') AS detail,
  period_start, category_id, country, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
  sum(qty)::BIGINT AS units, sum(line_total)::DECIMAL(38,2) AS merchandise_revenue
FROM lines GROUP BY currency, CUBE (period_start, category_id, country)
