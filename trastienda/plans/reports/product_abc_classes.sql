WITH sales AS (
    SELECT p.id AS product_id, coalesce(sum(subtotal), 0) AS revenue
    FROM productos p
    LEFT JOIN variantes v ON v.producto_id = p.id
    LEFT JOIN ventas_detalle ON variante_id = v.id
    GROUP BY p.id
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(revenue) OVER w - revenue AS revenue_before
    FROM sales
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT *,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN revenue_before * 100 < 80 * sum(revenue) OVER () THEN 'A'
        WHEN revenue_before * 100 < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
