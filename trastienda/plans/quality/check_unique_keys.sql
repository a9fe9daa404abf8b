SELECT table_name, column_name, key_value, count(*) AS row_count, min(row_key) AS first_row_key
FROM (
    SELECT 'clientes_raw', 'dni', dni, seq FROM clientes_raw
    UNION ALL SELECT 'clientes_raw', 'email', email, seq FROM clientes_raw
    UNION ALL SELECT 'maestro_productos', 'sku', sku, seq FROM maestro_productos
    UNION ALL SELECT 'clientes', 'email', email, id FROM clientes
    UNION ALL SELECT 'productos', 'nombre', nombre, id FROM productos
    UNION ALL SELECT 'ventas_cabecera', 'ticket_nro', ticket_nro::VARCHAR, id FROM ventas_cabecera
    UNION ALL SELECT tabla, 'cuit', cuit, id FROM catalogos WHERE tabla = 'proveedores'
    UNION ALL SELECT tabla, 'nombre', nombre, id FROM catalogos
    WHERE tabla IN ('provincias', 'categorias', 'metodos_pago')
) cells(table_name, column_name, key_value, row_key)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
