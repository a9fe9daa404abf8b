SELECT * FROM compras_cabecera
QUALIFY orden_compra_nro IS NULL OR id = min(id) OVER (PARTITION BY orden_compra_nro)
