-- Silver view of product variants.
SELECT variant_id, product_id, sku, name, price, currency, attributes, is_active,
       make_timestamp(epoch_us(created_at)) AS created_at_utc,
       make_timestamp(epoch_us(updated_at)) AS updated_at_utc
FROM product_variants
