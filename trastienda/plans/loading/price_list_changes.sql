SELECT p.id AS product_id, name, precio_lista AS old_price, list_price AS new_price,
    (list_price - precio_lista)::DOUBLE / nullif(precio_lista, 0) AS change_rate
FROM {{load_products}}
JOIN productos p ON p.id = stored_id
WHERE list_price <> precio_lista
