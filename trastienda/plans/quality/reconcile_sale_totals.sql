SELECT *, (recorded - expected)::DECIMAL(38, 2) AS difference
FROM (
    SELECT 'line' AS kind, id AS row_id, venta_id AS sale_id, subtotal AS recorded,
        (cantidad * precio_unitario_cobrado::DECIMAL(28, 2))::DECIMAL(38, 2) AS expected
    FROM ventas_detalle
    UNION ALL
    SELECT 'header', id, id, total_venta,
        (SELECT coalesce(sum(subtotal), 0) FROM ventas_detalle WHERE venta_id = h.id)
    FROM ventas_cabecera h
)
WHERE recorded <> expected
