SELECT * FROM named_networks
