SELECT * FROM bounded_networks
