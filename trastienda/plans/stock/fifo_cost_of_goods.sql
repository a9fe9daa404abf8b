WITH stacked AS (
    SELECT *, (sum(cantidad) OVER (
        PARTITION BY variante_id, sucursal_id, signed_quantity > 0
        ORDER BY fecha_hora NULLS LAST, id
    ))::DECIMAL(20, 2) AS upto
    FROM {{signed_movements}} WHERE cantidad > 0
), consumed AS (
    SELECT o.id, o.cantidad, coalesce(i.costo_unitario, 0) AS unit_cost,
        if(i.id IS NULL, 0,
            least(o.upto, i.upto) - greatest(o.upto - o.cantidad, i.upto - i.cantidad))
            AS units
    FROM (FROM stacked WHERE signed_quantity < 0) o
    LEFT JOIN (FROM stacked WHERE signed_quantity > 0) i
        ON i.variante_id = o.variante_id AND i.sucursal_id = o.sucursal_id
        AND i.upto - i.cantidad < o.upto AND o.upto - o.cantidad < i.upto
)
SELECT id AS movement_id, cantidad AS quantity, sum(units)::DECIMAL(10, 2) AS covered,
    sum(units * unit_cost)::DECIMAL(38, 4) AS fifo_cost
FROM consumed
GROUP BY id, cantidad
