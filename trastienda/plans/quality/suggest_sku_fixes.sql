-- Two texts are one edit apart if they are equal on both sides of a gap of at most one character.
WITH unknown AS (
    SELECT normal_sku AS sku, count(*) AS line_count
    FROM (
        SELECT normal_sku FROM {{screened_till_lines}}
        UNION ALL SELECT normal_sku FROM {{screened_order_lines}}
    )
    WHERE normal_sku IS NOT NULL AND normal_sku NOT IN (SELECT sku FROM variantes)
    GROUP BY normal_sku
), cut AS (
    SELECT *, unnest(range(length(sku) + 1)) AS at_place
    FROM (SELECT sku, false AS is_stored FROM unknown UNION SELECT sku, true FROM variantes)
), halves AS (
    SELECT sku, is_stored, left(sku, at_place) AS head,
        unnest([substr(sku, at_place + 1), substr(sku, at_place + 2)]) AS tail
    FROM cut
), near AS (
    SELECT DISTINCT a.sku, b.sku AS candidate
    FROM halves a JOIN halves b USING (head, tail)
    WHERE NOT a.is_stored AND b.is_stored
)
SELECT sku, line_count, count(candidate) AS candidates, min(candidate) AS suggestion
FROM unknown LEFT JOIN near USING (sku)
GROUP BY ALL
