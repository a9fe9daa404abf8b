WITH RECURSIVE purchases AS (
    SELECT *, row_number() OVER (PARTITION BY variante_id ORDER BY fecha_hora NULLS LAST, id)
        AS step
    FROM (
        SELECT *, sum(signed_quantity) OVER (
            PARTITION BY variante_id ORDER BY fecha_hora NULLS LAST, id
        ) - signed_quantity AS held
        FROM {{signed_movements}}
    )
    WHERE tipo_movimiento_id = 2 AND cantidad > 0 AND costo_unitario IS NOT NULL
), walk(variante_id, step, cost) AS (
    SELECT variante_id, step, costo_unitario::DOUBLE FROM purchases WHERE step = 1
    UNION ALL
    SELECT p.variante_id, p.step, if(
        held <= 0, costo_unitario,
        (held * cost + cantidad::DOUBLE * costo_unitario) / (held + cantidad)
    )
    FROM walk w JOIN purchases p ON p.variante_id = w.variante_id AND p.step = w.step + 1
)
SELECT variante_id AS variant_id, stock, average_cost, stock * average_cost AS stock_value
FROM (SELECT variante_id, sum(signed_quantity) AS stock FROM {{signed_movements}} GROUP BY ALL)
LEFT JOIN (SELECT variante_id, max_by(cost, step) AS average_cost FROM walk GROUP BY ALL)
    USING (variante_id)
