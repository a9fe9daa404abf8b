WITH batch AS (
    SELECT * FROM {{resolved_variants}} WHERE product_id IS NOT NULL AND length(sku) <= 50
)
SELECT coalesce(b.sku, v.sku) AS sku,
    coalesce(b.product_id, producto_id) AS product_id,
    coalesce(b.size_id, talle_id) AS size_id,
    coalesce(b.color_id, v.color_id) AS color_id,
    coalesce(b.min_stock, stock_minimo) AS min_stock,
    CASE WHEN v.id IS NULL THEN 'inserted' WHEN b.sku IS NULL THEN 'untouched' ELSE 'updated' END
        AS outcome,
    v.id AS stored_id,
    coalesce(v.id, coalesce(max(v.id) OVER (), 0)
        + row_number() OVER (PARTITION BY v.id ORDER BY b.sku)) AS id
FROM variantes v
FULL JOIN batch b ON b.sku = v.sku
