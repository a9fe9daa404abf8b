SELECT l.id AS line_id, venta_id AS sale_id, fecha_hora AS sold_at, canal_venta AS channel,
    (SELECT nombre FROM catalogos WHERE tabla = 'sucursales' AND id = h.sucursal_id) AS branch,
    (SELECT nombre FROM catalogos WHERE tabla = 'metodos_pago' AND id = metodo_pago_id)
        AS payment_method,
    (SELECT nombre FROM catalogos WHERE tabla = 'campanias_marketing' AND id = campania_id)
        AS campaign,
    (
        SELECT province.nombre FROM catalogos locality
        JOIN catalogos province ON province.tabla = 'provincias'
            AND province.id = locality.provincia_id
        WHERE locality.tabla = 'localidades' AND locality.id = c.localidad_id
    ) AS customer_province,
    sku, p.nombre AS product,
    (SELECT nombre FROM catalogos WHERE tabla = 'categorias' AND id = categoria_id) AS category,
    (SELECT nombre FROM catalogos WHERE tabla = 'colores' AND id = color_id) AS color,
    (SELECT nombre FROM catalogos WHERE tabla = 'talles' AND id = talle_id) AS size_name,
    (SELECT nombre FROM catalogos WHERE tabla = 'promociones' AND id = promocion_id) AS promotion,
    cantidad AS quantity, subtotal AS revenue,
    (subtotal - cantidad * costo_unitario_historico::DECIMAL(20, 2))::DECIMAL(38, 2) AS margin
FROM ventas_detalle l
LEFT JOIN ventas_cabecera h ON h.id = venta_id
LEFT JOIN clientes c ON c.id = cliente_id
LEFT JOIN variantes v ON v.id = variante_id
LEFT JOIN productos p ON p.id = producto_id
