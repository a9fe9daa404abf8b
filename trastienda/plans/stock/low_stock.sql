SELECT *, (min_stock - stock)::DECIMAL(38, 2) AS shortfall
FROM (
    SELECT id AS variant_id, sku, stock_minimo AS min_stock, (
        SELECT coalesce(sum(signed_quantity), 0) FROM {{signed_movements}} WHERE variante_id = v.id
    ) AS stock
    FROM variantes v
)
WHERE stock < min_stock
