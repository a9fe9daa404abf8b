SELECT * EXCLUDE (accepted_rows) FROM {{merged_customers}}
