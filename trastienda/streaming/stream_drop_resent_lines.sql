SELECT DISTINCT * EXCLUDE (seq) FROM compras_raw
