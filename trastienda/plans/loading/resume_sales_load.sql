-- Without the new ids, which need only be unique and above the stored ones.
SELECT seq, ticket_nro, l.sold_at, customer_id, variant_id, quantity,
    unit_price::DECIMAL(12, 2) AS unit_price, unit_cost::DECIMAL(12, 2) AS unit_cost,
    subtotal::DECIMAL(12, 2) AS subtotal, promotion_id
FROM {{matched_sale_lines}} l
JOIN {{ticket_outcomes}} USING (ticket_nro)
WHERE outcome = 'loaded'
