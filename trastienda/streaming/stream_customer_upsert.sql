-- Without the ids, which depend on where the batches are cut.
SELECT dni, first_name, last_name, birth_date, gender, email, locality_id, accepted_rows
FROM {{merged_customers}}
