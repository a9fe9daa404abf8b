SELECT * EXCLUDE (category) FROM {{grouped_products}}
WHERE list_price >= 0 AND category_id IS NOT NULL
