-- Silver view of products; the source carries no generated search text.
SELECT product_id, category_id, name, slug, description, attributes, is_active,
       CAST(NULL AS VARCHAR) AS search,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc,
       make_timestamp(epoch_us(deleted_at)) AS deleted_at_utc
FROM products
