SELECT table_name, count(id) AS row_count, max(id) AS max_id
FROM unnest(['provincias', 'localidades', 'categorias', 'talles', 'colores', 'sucursales',
    'empleados', 'metodos_pago', 'proveedores', 'promociones', 'campanias_marketing', 'clientes',
    'productos', 'variantes', 'ventas_cabecera', 'ventas_detalle', 'ordenes_compra_cabecera',
    'ordenes_compra_detalle', 'tipo_movimiento', 'stock_movimiento']) names(table_name)
LEFT JOIN {{stored_ids}} USING (table_name)
GROUP BY table_name
