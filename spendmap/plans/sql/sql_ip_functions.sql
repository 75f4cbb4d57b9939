SELECT network, low, high, low_num, high_num FROM bounded_networks
