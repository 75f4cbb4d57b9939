SELECT * FROM purchases WHERE client_ip <> '0.0.0.0'
