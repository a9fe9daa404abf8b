SELECT * EXCLUDE (normal_sku) FROM {{purchase_lines}}
