-- The valid purchase lines, each with its order's header and its SKU in normal form.
SELECT seq, orden_compra_id AS order_nro,
    first_value(line_date) OVER whole AS order_date,
    first_value(proveedor_id) OVER whole AS supplier_id,
    first_value(estado_pedido) OVER whole AS status,
    (sum(cantidad * round(costo_unitario_pactado, 2)::DECIMAL(28, 2)) OVER whole)::DECIMAL(38, 2)
        AS total,
    sku_variante AS sku, cantidad AS quantity,
    round(costo_unitario_pactado, 2)::DECIMAL(18, 2) AS unit_cost, normal_sku
FROM {{screened_order_lines}}
WHERE reason IS NULL
WINDOW whole AS (
    PARTITION BY orden_compra_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
