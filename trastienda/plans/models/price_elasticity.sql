WITH points AS (
    SELECT categoria_id, ln(precio_unitario_cobrado::DOUBLE / precio_lista) AS x, ln(cantidad) AS y
    FROM ventas_detalle
    JOIN variantes v ON v.id = variante_id
    JOIN productos p ON p.id = producto_id
    WHERE cantidad > 0 AND precio_unitario_cobrado > 0 AND precio_lista > 0
)
SELECT categoria_id AS category_id, count(*) AS line_count,
    if(max(x) - min(x) < 1e-9, NULL, regr_slope(y, x)) AS elasticity,
    if(max(x) - min(x) < 1e-9, NULL, regr_intercept(y, x)) AS intercept
FROM points
GROUP BY categoria_id
