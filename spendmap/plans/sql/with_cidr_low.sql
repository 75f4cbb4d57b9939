SELECT network, low, low_num FROM bounded_networks
