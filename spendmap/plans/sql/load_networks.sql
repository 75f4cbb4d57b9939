SELECT * FROM loaded_networks
