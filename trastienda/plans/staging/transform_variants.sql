SELECT normal_sku AS sku,
    regexp_replace(categoria, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
    regexp_replace(producto, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product,
    size_id, color_id, min_stock
FROM {{screened_master_rows}}
WHERE reason IS NULL
