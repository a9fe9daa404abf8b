-- The staged variants with their product's id, null without one.
SELECT *, (
    SELECT max(p.id) FROM productos p
    JOIN catalogos c ON c.tabla = 'categorias' AND c.id = p.categoria_id
    WHERE p.nombre = product AND c.nombre = category
) AS product_id
FROM {{transform_variants}}
