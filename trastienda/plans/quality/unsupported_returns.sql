WITH returns AS (
    SELECT referencia_id AS sale_id, variante_id AS variant_id, sum(cantidad) AS returned,
        min(fecha_hora) AS returned_at
    FROM stock_movimiento WHERE tipo_movimiento_id = 7 GROUP BY ALL
), compared AS (
    SELECT *, (SELECT fecha_hora FROM ventas_cabecera WHERE id = sale_id) AS sold_at, (
        SELECT sum(cantidad) FROM ventas_detalle
        WHERE venta_id = sale_id AND variante_id = variant_id
    ) AS units
    FROM returns
)
SELECT sale_id, variant_id, coalesce(units, 0)::DECIMAL(38, 2) AS sold, returned,
    CASE WHEN units IS NULL THEN 'not_sold' WHEN returned > units THEN 'more_than_sold'
        WHEN returned_at < sold_at THEN 'before_sale' END AS finding
FROM compared
WHERE finding IS NOT NULL
