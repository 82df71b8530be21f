-- Variants with a negative price.
SELECT variant_id FROM product_variants WHERE price < 0
