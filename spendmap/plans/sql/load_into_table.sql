SELECT * FROM networks UNION ALL SELECT * FROM loaded_networks
