WITH marks AS (
    SELECT 'ventas_raw' AS table_name, seq AS row_key, cantidad > 0 AS cantidad,
        COLUMNS(['precio_unitario_cobrado', 'costo_unitario_historico']) >= 0
    FROM ventas_raw
    UNION ALL BY NAME
    SELECT 'compras_raw' AS table_name, seq AS row_key, cantidad > 0 AS cantidad,
        costo_unitario_pactado >= 0 AS costo_unitario_pactado,
        estado_pedido IN ('Pendiente', 'Recibido', 'Cancelado') AS estado_pedido
    FROM compras_raw
    UNION ALL BY NAME
    SELECT 'maestro_productos' AS table_name, seq AS row_key,
        COLUMNS(['precio_lista', 'stock_minimo']) >= 0,
        regexp_full_match(codigo_hex, '#[0-9A-Fa-f]{6}') AS codigo_hex
    FROM maestro_productos
    UNION ALL BY NAME
    SELECT 'ventas_cabecera' AS table_name, id AS row_key, total_venta >= 0 AS total_venta
    FROM ventas_cabecera
    UNION ALL BY NAME
    SELECT 'clientes' AS table_name, id AS row_key,
        genero IN ('Masculino', 'Femenino', 'otro') AS genero
    FROM clientes
    UNION ALL BY NAME
    SELECT tabla AS table_name, id AS row_key,
        regexp_full_match(codigo_hex, '#[0-9A-Fa-f]{6}') AS codigo_hex
    FROM catalogos WHERE tabla = 'colores'
    UNION ALL BY NAME
    SELECT tabla AS table_name, id AS row_key, fecha_fin >= fecha_inicio AS fecha_fin,
        tipo_descuento IN ('Porcentaje', 'Monto Fijo') AS tipo_descuento
    FROM catalogos WHERE tabla = 'promociones'
)
SELECT table_name, column_name, row_key
FROM (UNPIVOT marks ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE passes)
WHERE NOT passes
