WITH ordered AS MATERIALIZED {{purchase_lines}}, positions AS (
    SELECT v.id AS variant_id, coalesce(stock_minimo, 0) AS min_stock,
        (SELECT coalesce(sum(signed_quantity), 0) FROM {{signed_movements}}
            WHERE variante_id = v.id)
            AS stock,
        (
            SELECT coalesce(sum(cantidad), 0) FROM stock_movimiento
            WHERE variante_id = v.id AND tipo_movimiento_id = 1
                AND fecha_hora::DATE > (SELECT max(fecha_hora)::DATE - 30 FROM stock_movimiento)
        ) AS demand,
        (
            SELECT coalesce(sum(quantity), 0)::BIGINT FROM ordered
            WHERE normal_sku = v.sku AND status = 'Pendiente'
        ) AS on_order,
        (
            SELECT first(supplier_id ORDER BY order_date DESC, seq DESC) FROM ordered
            WHERE normal_sku = v.sku AND status <> 'Cancelado'
        ) AS supplier_id
    FROM variantes v
    JOIN productos p ON p.id = v.producto_id AND p.activo
)
SELECT variant_id, stock, demand, on_order,
    ceil(min_stock + demand - stock - on_order)::BIGINT AS proposed, supplier_id
FROM positions
WHERE proposed > 0
