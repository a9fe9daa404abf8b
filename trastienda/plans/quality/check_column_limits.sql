WITH texts(table_name, seq, column_name, cell, max_length) AS (
    SELECT 'clientes_raw', seq, unnest(['nombre', 'apellido', 'dni', 'email']),
        unnest([nombre, apellido, dni, email]), unnest([100, 100, 20, 150])
    FROM clientes_raw
    UNION ALL
    SELECT 'maestro_productos', seq,
        unnest(['categoria', 'producto', 'color', 'talle', 'sku', 'codigo_hex']),
        unnest([categoria, producto, color, talle, sku, codigo_hex]),
            unnest([100, 150, 50, 50, 50, 7])
    FROM maestro_productos
    UNION ALL SELECT 'ventas_raw', seq, 'sucursal', sucursal, 100 FROM ventas_raw
    UNION ALL SELECT 'ventas_raw', seq, 'sku_variante', sku_variante, 50 FROM ventas_raw
    UNION ALL SELECT 'compras_raw', seq, 'sku_variante', sku_variante, 50 FROM compras_raw
), amounts(table_name, seq, column_name, cell) AS (
    SELECT 'ventas_raw', seq,
        unnest(['precio_unitario_cobrado', 'costo_unitario_historico', 'subtotal']),
        unnest([precio_unitario_cobrado, costo_unitario_historico, subtotal])
    FROM ventas_raw
    UNION ALL SELECT 'maestro_productos', seq, 'precio_lista', precio_lista FROM maestro_productos
    UNION ALL
    SELECT 'compras_raw', seq, 'costo_unitario_pactado', costo_unitario_pactado FROM compras_raw
)
SELECT table_name, column_name, seq, length(cell)::INT AS text_length,
    NULL::DECIMAL(18, 2) AS amount
FROM texts WHERE length(cell) > max_length
UNION ALL
SELECT table_name, column_name, seq, NULL, round(cell, 2)
FROM amounts WHERE abs(round(cell, 2)) >= 10000000000
