WITH counts AS (
    SELECT 'clientes' AS table_name, (SELECT count(*) FROM clientes_raw) AS offered, 0 AS no_parent,
        (SELECT count(*) FROM {{accepted_customers}}) AS accepted,
        count(*) FILTER (outcome = 'inserted') AS inserted, count(*) AS table_total
    FROM {{load_customers}}
    UNION ALL
    SELECT 'productos', (SELECT count(*) FROM {{transform_products}}), 0,
        (SELECT count(*) FROM {{accepted_products}}),
        count(*) FILTER (outcome = 'inserted'), count(*)
    FROM {{load_products}}
    UNION ALL
    SELECT 'variantes', count(*), count(*) - count(product_id),
        count(product_id) FILTER (length(sku) <= 50),
        (SELECT count(*) - count(stored_id) FROM {{load_variants}}),
        (SELECT count(*) FROM {{load_variants}})
    FROM {{resolved_variants}}
)
SELECT table_name, offered, no_parent, offered - no_parent - accepted AS failed, inserted,
    accepted - inserted AS updated, table_total
FROM counts
