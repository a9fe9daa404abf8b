SELECT seq, p.id AS promotion_id,
    round(CASE
        WHEN precio_unitario_cobrado IS NULL OR valor_descuento IS NULL THEN NULL
        WHEN tipo_descuento = 'Porcentaje'
            THEN precio_unitario_cobrado::DECIMAL(20, 4) * (1 - valor_descuento * 0.01)
        ELSE greatest(precio_unitario_cobrado - valor_descuento, 0)
    END, 2)::DECIMAL(38, 2) AS discounted_price
FROM {{screened_till_lines}}
JOIN catalogos p ON sold_at::DATE BETWEEN fecha_inicio AND fecha_fin
WHERE p.tabla = 'promociones'
