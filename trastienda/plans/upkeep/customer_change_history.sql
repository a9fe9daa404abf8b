WITH states AS (
    SELECT dni, NULL::BIGINT AS seq, email, localidad_id AS locality_id FROM clientes
    UNION ALL
    SELECT dni, seq, email, locality_id FROM {{transform_customers}} WHERE dni IS NOT NULL
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY dni ORDER BY seq NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
        OR locality_id IS DISTINCT FROM lag(locality_id) OVER w
)
SELECT dni, (row_number() OVER w)::INT AS version_no, email, locality_id, seq AS from_seq,
    lead(seq) OVER w AS to_seq, lead(seq) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY dni ORDER BY seq NULLS FIRST)
