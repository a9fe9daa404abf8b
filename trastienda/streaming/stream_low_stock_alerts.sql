SELECT m.id AS movement_id, variante_id AS variant_id,
    sum(signed_quantity) OVER (PARTITION BY variante_id ORDER BY m.id) AS stock,
    stock_minimo AS min_stock
FROM {{signed_movements}} m
JOIN variantes v ON v.id = variante_id
QUALIFY stock < stock_minimo AND stock - signed_quantity >= stock_minimo
