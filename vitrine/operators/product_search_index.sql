-- Every word of each product's name and description, plurals also without their s.
WITH tokens AS (
  SELECT product_id, true AS in_name, unnest(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS token FROM products
  UNION ALL SELECT product_id, false, unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) FROM products
), entries AS (
  SELECT token AS word, product_id, in_name FROM tokens
  UNION ALL SELECT token[:-2], product_id, in_name FROM tokens WHERE length(token) > 3 AND suffix(token, 's')
)
SELECT word, product_id, count(*) AS occurrences, bool_or(in_name) AS in_name FROM entries GROUP BY word, product_id
