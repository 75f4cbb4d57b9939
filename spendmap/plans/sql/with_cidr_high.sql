SELECT network, high, high_num FROM bounded_networks
