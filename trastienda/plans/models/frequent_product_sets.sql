WITH contents AS (
    SELECT DISTINCT venta_id AS basket, producto_id AS item
    FROM ventas_detalle JOIN variantes v ON v.id = variante_id
), sized AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM contents) AS n FROM contents
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY item) / n AS chance FROM sized
), pairs AS (
    SELECT basket, a.n, [a.item, b.item] AS items, a.chance * b.chance AS chance
    FROM singles a JOIN singles b USING (basket) WHERE b.item > a.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= greatest(5, a.n / 1000)
), triples AS (
    SELECT basket, a.n, a.items || [item] AS items, a.chance * b.chance AS chance
    FROM pairs a JOIN singles b USING (basket) WHERE item > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, item) >= greatest(5, a.n / 1000)
), quadruples AS (
    SELECT basket, a.n, a.items || [item] AS items, a.chance * b.chance AS chance
    FROM triples a JOIN singles b USING (basket) WHERE item > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, item) >= greatest(5, a.n / 1000)
)
SELECT items AS product_ids, count(*) AS baskets, count(*) / n AS support,
    count(*) / n / min(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items, n
