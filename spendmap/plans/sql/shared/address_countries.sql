-- The name rule: the narrowest named block with each address among its hosts.
SELECT client_ip, country
FROM named_networks
JOIN block_bounds USING (network)
JOIN address_numbers ON ip_num > low_num AND ip_num < high_num
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY size, country) = 1
