SELECT b.nombre AS branch, count(*)::INT AS staff_count,
    list(e.id ORDER BY e.fecha_ingreso NULLS LAST, e.id) AS employee_ids,
    list(e.fecha_ingreso ORDER BY e.fecha_ingreso NULLS LAST, e.id) AS hire_dates
FROM catalogos e
JOIN catalogos b ON b.tabla = 'sucursales' AND b.id = e.sucursal_id
WHERE e.tabla = 'empleados' AND e.cargo <> 'Supervisor' AND b.nombre IS NOT NULL
GROUP BY b.nombre
