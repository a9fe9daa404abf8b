SELECT seq, supplier_id, unit_cost AS agreed_cost,
    round(0.4 * precio_lista, 2)::DECIMAL(12, 2) AS estimated_cost,
    round(0.9 * estimated_cost, 2)::DECIMAL(12, 2) AS floor_cost,
    CASE WHEN unit_cost < floor_cost THEN 'below' WHEN unit_cost > estimated_cost THEN 'above'
        ELSE 'within' END AS band
FROM {{purchase_lines}} l
JOIN variantes v ON v.sku = l.normal_sku
JOIN productos p ON p.id = v.producto_id
