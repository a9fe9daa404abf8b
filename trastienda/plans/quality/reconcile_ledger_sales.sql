WITH lines AS (
    SELECT venta_id AS sale_id, variante_id AS variant_id, sum(cantidad) AS units
    FROM ventas_detalle GROUP BY ALL
), ledger AS (
    SELECT referencia_id AS sale_id, variante_id AS variant_id, sum(cantidad) AS units
    FROM stock_movimiento WHERE tipo_movimiento_id = 1 AND referencia_id IS NOT NULL GROUP BY ALL
)
SELECT sale_id, variant_id, coalesce(lines.units, 0)::DECIMAL(38, 2) AS sold,
    coalesce(ledger.units, 0)::DECIMAL(38, 2) AS posted,
    CASE WHEN ledger.units IS NULL THEN 'not_posted' WHEN lines.units IS NULL THEN 'not_sold'
        ELSE 'quantity' END AS finding
FROM lines FULL JOIN ledger USING (sale_id, variant_id)
WHERE sold <> posted
