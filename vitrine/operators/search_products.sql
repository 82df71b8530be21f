-- Products whose name and description contain the folded token 'widget'.
WITH t AS (
  SELECT product_id, name,
         regexp_extract_all(lower(concat_ws(' ', name, description)), '[\p{L}\p{Nd}]+') AS tokens
  FROM products
), f AS (
  SELECT product_id, name,
         list_concat(tokens, list_transform(list_filter(tokens, lambda x: length(x) > 3 AND suffix(x, 's')),
                                            lambda x: x[1:length(x) - 1])) AS folded
  FROM t
)
SELECT product_id, name FROM f WHERE list_contains(folded, 'widget')
