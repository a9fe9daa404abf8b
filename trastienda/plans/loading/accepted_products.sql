SELECT * FROM {{grouped_products}}
WHERE category_id IS NOT NULL AND list_price >= 0 AND list_price < 10000000000
    AND length(name) <= 150
