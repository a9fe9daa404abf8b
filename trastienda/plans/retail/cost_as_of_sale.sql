WITH sales AS (
    SELECT *, sold_at::DATE AS sale_day,
        upper(regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS normal_sku
    FROM {{transform_sales}}
), received AS (
    SELECT * FROM {{purchase_lines}} WHERE status = 'Recibido'
    QUALIFY row_number() OVER (PARTITION BY normal_sku, order_date ORDER BY seq DESC) = 1
)
SELECT s.seq, s.unit_cost AS recorded_cost, p.seq AS purchase_seq, order_date AS purchase_date,
    p.unit_cost AS purchase_cost, (s.unit_cost - p.unit_cost)::DECIMAL(18, 2) AS cost_gap
FROM sales s
ASOF LEFT JOIN received p ON p.normal_sku = s.normal_sku AND s.sale_day >= p.order_date
