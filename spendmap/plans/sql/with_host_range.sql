SELECT network, host_low_num, host_high_num FROM bounded_networks
