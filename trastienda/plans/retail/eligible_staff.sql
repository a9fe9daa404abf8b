SELECT h.id AS sale_id, count(*)::INT AS eligible_count, list(e.id ORDER BY e.id) AS eligible_ids,
    bool_or(e.id = h.empleado_id) AS seller_eligible
FROM ventas_cabecera h
JOIN catalogos e ON e.sucursal_id = h.sucursal_id AND e.fecha_ingreso <= h.fecha_hora::DATE
WHERE e.tabla = 'empleados' AND e.cargo <> 'Supervisor'
GROUP BY h.id
