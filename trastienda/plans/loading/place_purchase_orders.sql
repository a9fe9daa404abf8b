WITH lines AS MATERIALIZED {{purchase_lines}}, costed AS (
    SELECT variant_id, p.supplier_id, proposed AS quantity,
        (
            SELECT first(unit_cost ORDER BY order_date DESC, seq DESC) FROM lines
            WHERE normal_sku = v.sku AND status <> 'Cancelado'
        ) AS unit_cost
    FROM {{reorder_proposals}} p JOIN variantes v ON v.id = variant_id
), judged AS (
    SELECT *, sum(quantity::DECIMAL(19, 0) * unit_cost) OVER supplier AS amount,
        CASE
            WHEN (supplier_id IN (SELECT id FROM catalogos WHERE tabla = 'proveedores')) IS NOT TRUE
                THEN 'no_supplier'
            WHEN amount >= 10000000000 OR max(quantity) OVER supplier >= 2147483648 THEN 'violation'
            ELSE 'placed'
        END AS outcome
    FROM costed
    WINDOW supplier AS (PARTITION BY supplier_id)
)
SELECT * EXCLUDE (amount), if(outcome = 'placed', DATE '2026-01-01', NULL) AS order_date,
    if(outcome = 'placed', 'Pendiente', NULL) AS status,
    if(outcome = 'placed', amount, NULL)::DECIMAL(12, 2) AS total
FROM judged
