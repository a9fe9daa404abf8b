WITH marks AS (
    SELECT 'ventas_raw' AS table_name, seq AS row_key,
        COLUMNS(['ticket_nro', 'dni_cliente', 'sucursal', 'empleado_id', 'metodo_pago_id',
            'sku_variante', 'cantidad', 'precio_unitario_cobrado', 'costo_unitario_historico',
            'subtotal']) IS NULL
    FROM ventas_raw
    UNION ALL BY NAME
    SELECT 'compras_raw' AS table_name, seq AS row_key,
        COLUMNS(['orden_compra_id', 'proveedor_id', 'sku_variante', 'cantidad',
            'costo_unitario_pactado']) IS NULL
    FROM compras_raw
    UNION ALL BY NAME
    SELECT 'maestro_productos' AS table_name, seq AS row_key,
        COLUMNS(['categoria', 'producto', 'precio_lista', 'color', 'talle', 'sku']) IS NULL
    FROM maestro_productos
    UNION ALL BY NAME
    SELECT 'clientes_raw' AS table_name, seq AS row_key,
        COLUMNS(['nombre', 'apellido', 'dni', 'id_localidad']) IS NULL
    FROM clientes_raw
    UNION ALL BY NAME
    SELECT tabla AS table_name, id AS row_key, nombre IS NULL AS nombre,
        tabla = 'localidades' AND provincia_id IS NULL AS provincia_id,
        tabla IN ('sucursales', 'proveedores') AND localidad_id IS NULL AS localidad_id,
        tabla = 'empleados' AND apellido IS NULL AS apellido,
        tabla = 'empleados' AND sucursal_id IS NULL AS sucursal_id,
        tabla = 'proveedores' AND cuit IS NULL AS cuit,
        tabla = 'promociones' AND valor_descuento IS NULL AS valor_descuento,
        tabla IN ('promociones', 'campanias_marketing') AND fecha_inicio IS NULL AS fecha_inicio,
        tabla IN ('promociones', 'campanias_marketing') AND fecha_fin IS NULL AS fecha_fin
    FROM catalogos
)
SELECT table_name, column_name, row_key
FROM (UNPIVOT marks ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE fails)
WHERE fails
