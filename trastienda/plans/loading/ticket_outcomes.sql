WITH matched AS (
    SELECT ticket_nro, count(*) AS line_count, sum(subtotal) AS amount,
        bool_or(subtotal IS NULL OR greatest(unit_price, unit_cost, abs(subtotal)) >= 10000000000
            OR (promotion_id IS NOT NULL
                AND promotion_id NOT IN (SELECT id FROM catalogos WHERE tabla = 'promociones'))
        ) AS has_bad_line
    FROM {{matched_sale_lines}}
    GROUP BY ticket_nro
), resolved AS (
    SELECT * EXCLUDE (line_count),
        (SELECT max(id) FROM clientes c WHERE c.dni = h.dni) AS customer_id,
        (SELECT max(id) FROM catalogos WHERE tabla = 'sucursales' AND nombre = branch) AS branch_id
    FROM {{ticket_headers}} h
)
SELECT *,
    CASE
        WHEN ticket_nro IN (SELECT ticket_nro FROM ventas_cabecera) THEN 'known'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN branch_id IS NULL THEN 'no_branch'
        WHEN employee_id IN (SELECT id FROM catalogos WHERE tabla = 'empleados')
            AND payment_method_id IN (SELECT id FROM catalogos WHERE tabla = 'metodos_pago')
            AND (campaign_id IS NULL
                OR campaign_id IN (SELECT id FROM catalogos WHERE tabla = 'campanias_marketing'))
            AND total >= 0 AND total < 10000000000 AND has_bad_line IS NOT TRUE THEN 'loaded'
        ELSE 'violation'
    END AS outcome
FROM resolved
LEFT JOIN matched USING (ticket_nro)
