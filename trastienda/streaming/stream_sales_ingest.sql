SELECT * FROM {{ticket_headers}}
