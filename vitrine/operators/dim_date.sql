-- Date dimension: one row per UTC date with at least one order.
WITH days AS (
  SELECT DISTINCT CAST(make_timestamp(epoch_us(ordered_at)) AS DATE) AS full_date
  FROM shop_orders WHERE ordered_at IS NOT NULL
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_key,
       full_date,
       CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(month(full_date) AS INTEGER) AS month_number,
       strftime(full_date, '%B') AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter_number,
       CAST(year(full_date) AS INTEGER) AS year_number
FROM days
