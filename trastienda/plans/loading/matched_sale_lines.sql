-- The staged sale lines whose SKU is a stored variant's.
SELECT l.*, v.id AS variant_id
FROM {{transform_sales}} l
JOIN variantes v ON v.sku = upper(regexp_replace(l.sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '',
    'g'))
