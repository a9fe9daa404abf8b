WITH sales AS (
    SELECT sucursal_id AS branch_id, date_trunc('month', fecha_hora)::DATE AS month_start,
        producto_id AS product_id, sum(cantidad)::BIGINT AS units, sum(subtotal) AS revenue
    FROM ventas_detalle
    JOIN ventas_cabecera h ON h.id = venta_id AND fecha_hora IS NOT NULL
    JOIN variantes v ON v.id = variante_id
    GROUP BY ALL
)
SELECT branch_id, month_start,
    (row_number() OVER (PARTITION BY branch_id, month_start ORDER BY revenue DESC, product_id))::INT
        AS place,
    product_id, units, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY branch_id, month_start), 0)
        AS revenue_share
FROM sales
QUALIFY place <= 10
