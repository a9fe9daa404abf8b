WITH referring AS (
    SELECT 'ventas_cabecera' AS table_name, id, cliente_id, sucursal_id, empleado_id,
        metodo_pago_id, campania_id
    FROM ventas_cabecera
    UNION ALL BY NAME
    SELECT 'ventas_detalle' AS table_name, id, venta_id, variante_id, promocion_id
        FROM ventas_detalle
    UNION ALL BY NAME
    SELECT 'stock_movimiento' AS table_name, id, variante_id, sucursal_id, tipo_movimiento_id
    FROM stock_movimiento
    UNION ALL BY NAME
    SELECT 'variantes' AS table_name, id, producto_id, talle_id, color_id FROM variantes
    UNION ALL BY NAME SELECT 'productos' AS table_name, id, categoria_id FROM productos
    UNION ALL BY NAME SELECT 'clientes' AS table_name, id, localidad_id FROM clientes
    UNION ALL BY NAME
    SELECT tabla AS table_name, id,
        if(tabla IN ('sucursales', 'proveedores'), localidad_id, NULL) AS localidad_id,
        if(tabla = 'localidades', provincia_id, NULL) AS provincia_id,
        if(tabla = 'empleados', sucursal_id, NULL) AS sucursal_id
    FROM catalogos
), parents(column_name, parent) AS (
    VALUES ('cliente_id', 'clientes'), ('sucursal_id', 'sucursales'), ('empleado_id', 'empleados'),
        ('metodo_pago_id', 'metodos_pago'), ('campania_id', 'campanias_marketing'),
        ('venta_id', 'ventas_cabecera'), ('variante_id', 'variantes'),
        ('promocion_id', 'promociones'), ('tipo_movimiento_id', 'tipo_movimiento'),
        ('producto_id', 'productos'), ('talle_id', 'talles'), ('color_id', 'colores'),
        ('categoria_id', 'categorias'), ('localidad_id', 'localidades'),
        ('provincia_id', 'provincias')
)
SELECT table_name, column_name, id AS row_key, missing_id
FROM (UNPIVOT referring ON COLUMNS('_id$') INTO NAME column_name VALUE missing_id) r
JOIN parents USING (column_name)
WHERE NOT EXISTS (FROM {{stored_ids}} s WHERE s.table_name = parent AND s.id = missing_id)
