-- The staged customer rows that the load accepts.
WITH sound AS (
    SELECT *, first_value(dni) OVER (PARTITION BY email ORDER BY seq) AS first_claimant
    FROM {{transform_customers}}
    WHERE dni IS NOT NULL AND length(first_name) <= 100 AND length(last_name) <= 100
        AND coalesce(length(email), 0) <= 150
        AND locality_id IN (SELECT id FROM catalogos WHERE tabla = 'localidades')
)
SELECT * FROM sound s
WHERE NOT EXISTS (FROM clientes c WHERE c.email = s.email AND c.dni <> s.dni)
    AND (email IS NULL OR dni = first_claimant OR EXISTS (FROM clientes c WHERE c.email = s.email))
