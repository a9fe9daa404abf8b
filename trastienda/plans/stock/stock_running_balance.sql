SELECT id AS movement_id, variante_id AS variant_id, sucursal_id AS branch_id, signed_quantity,
    sum(signed_quantity) OVER (
        PARTITION BY variante_id, sucursal_id ORDER BY fecha_hora NULLS LAST, id
    ) AS balance
FROM {{signed_movements}}
