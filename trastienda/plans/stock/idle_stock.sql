SELECT variante_id AS variant_id, sucursal_id AS branch_id, sum(signed_quantity) AS stock,
    max(fecha_hora::DATE) FILTER (tipo_movimiento_id = 1) AS last_sold,
    (
        (SELECT max(fecha_hora::DATE) FROM {{signed_movements}})
        - coalesce(last_sold, min(fecha_hora::DATE))
    )::INT AS days_idle
FROM {{signed_movements}}
GROUP BY variante_id, sucursal_id
HAVING stock > 0
    AND coalesce(last_sold, min(fecha_hora::DATE))
        <= (SELECT max(fecha_hora::DATE) - 180 FROM {{signed_movements}})
