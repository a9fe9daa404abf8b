-- The product master's rows as variants, and the first rule that each fails.
WITH parsed AS (
    SELECT *,
        upper(nullif(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''))
            AS normal_sku,
        coalesce(trunc(stock_minimo), 0)::INT AS min_stock,
        (SELECT max(id) FROM catalogos WHERE tabla = 'colores' AND nombre = color) AS color_id,
        (SELECT max(id) FROM catalogos WHERE tabla = 'talles' AND nombre = talle) AS size_id
    FROM maestro_productos
)
SELECT *,
    CASE
        WHEN normal_sku IS NULL THEN 'missing_data'
        WHEN min_stock < 0 THEN 'min_stock'
        WHEN row_number() OVER (PARTITION BY normal_sku, min_stock < 0 ORDER BY seq) > 1
            THEN 'duplicate_sku'
        WHEN color_id IS NULL THEN 'color'
        WHEN size_id IS NULL THEN 'size'
    END AS reason
FROM parsed
