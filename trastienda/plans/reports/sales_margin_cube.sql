WITH lines AS (
    SELECT l.*, date_trunc('month', fecha_hora)::DATE AS month_start, sucursal_id AS branch_id,
        canal_venta AS channel, categoria_id AS category_id
    FROM ventas_detalle l
    JOIN ventas_cabecera h ON h.id = venta_id
    LEFT JOIN variantes v ON v.id = variante_id
    LEFT JOIN productos p ON p.id = producto_id
)
SELECT grouping(month_start, branch_id, channel, category_id)::INT AS rolled_up,
    month_start, branch_id, channel, category_id, count(DISTINCT venta_id) AS tickets,
    sum(cantidad)::BIGINT AS units, sum(subtotal) AS revenue,
    sum(cantidad * costo_unitario_historico::DECIMAL(20, 2)) AS cost, revenue - cost AS margin,
    margin::DOUBLE / nullif(revenue, 0) AS margin_rate
FROM lines
GROUP BY CUBE (month_start, branch_id, channel, category_id)
HAVING count(*) > 0
