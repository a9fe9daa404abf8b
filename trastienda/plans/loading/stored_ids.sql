-- The id of every stored row, with its table's name.
SELECT tabla AS table_name, id FROM catalogos
UNION ALL SELECT 'clientes', id FROM clientes
UNION ALL SELECT 'productos', id FROM productos
UNION ALL SELECT 'variantes', id FROM variantes
UNION ALL SELECT 'ventas_cabecera', id FROM ventas_cabecera
UNION ALL SELECT 'ventas_detalle', id FROM ventas_detalle
UNION ALL SELECT 'stock_movimiento', id FROM stock_movimiento
UNION ALL SELECT 'tipo_movimiento', unnest(range(1, 8))
