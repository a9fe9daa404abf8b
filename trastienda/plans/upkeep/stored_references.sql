-- Every reference to a list entry, customer, product or variant.
WITH cells AS (
    UNPIVOT (
        SELECT tabla AS table_name, id, provincia_id, NULL AS localidad_id, NULL AS sucursal_id
        FROM catalogos WHERE tabla = 'localidades'
        UNION ALL BY NAME SELECT tabla AS table_name, id, localidad_id
        FROM catalogos WHERE tabla IN ('sucursales', 'proveedores')
        UNION ALL BY NAME SELECT tabla AS table_name, id, sucursal_id
        FROM catalogos WHERE tabla = 'empleados'
        UNION ALL BY NAME SELECT 'clientes' AS table_name, id, localidad_id FROM clientes
        UNION ALL BY NAME SELECT 'productos' AS table_name, id, categoria_id FROM productos
        UNION ALL BY NAME SELECT 'variantes' AS table_name, id, producto_id, talle_id, color_id
        FROM variantes
        UNION ALL BY NAME SELECT 'ventas_cabecera' AS table_name, id, cliente_id, sucursal_id,
            empleado_id, metodo_pago_id, campania_id
        FROM ventas_cabecera
        UNION ALL BY NAME SELECT 'ventas_detalle' AS table_name, id, variante_id, promocion_id
        FROM ventas_detalle
        UNION ALL BY NAME SELECT 'stock_movimiento' AS table_name, id, variante_id, sucursal_id
        FROM stock_movimiento
        UNION ALL BY NAME SELECT 'compras_cabecera' AS table_name, id, proveedor_id
        FROM compras_cabecera
        UNION ALL BY NAME SELECT 'compras_detalle' AS table_name, id, variante_id, sucursal_id
        FROM compras_detalle
    ) ON COLUMNS('_id$') INTO NAME column_name VALUE parent_key
)
SELECT table_name, column_name, id AS row_key, parent, parent_key
FROM cells JOIN (VALUES
    ('provincia_id', 'provincias'), ('localidad_id', 'localidades'), ('sucursal_id', 'sucursales'),
    ('categoria_id', 'categorias'), ('producto_id', 'productos'), ('talle_id', 'talles'),
    ('color_id', 'colores'), ('cliente_id', 'clientes'), ('empleado_id', 'empleados'),
    ('metodo_pago_id', 'metodos_pago'), ('campania_id', 'campanias_marketing'),
    ('variante_id', 'variantes'), ('promocion_id', 'promociones'), ('proveedor_id', 'proveedores')
) parents(column_name, parent) USING (column_name)
