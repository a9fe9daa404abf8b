SELECT lookup, name, count(*) AS affected
FROM (
    SELECT 'category' AS lookup, category AS name FROM {{grouped_products}}
    WHERE list_price >= 0 AND category_id IS NULL
    UNION ALL SELECT 'color', color FROM {{screened_master_rows}} WHERE reason = 'color'
    UNION ALL SELECT 'size', talle FROM {{screened_master_rows}} WHERE reason = 'size'
)
GROUP BY lookup, name
