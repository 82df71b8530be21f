-- Silver view of categories.
SELECT category_id, parent_category_id, name, slug, description,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc
FROM categories
