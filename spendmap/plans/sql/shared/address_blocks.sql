-- The id rule: the narrowest block with an id around each address.
SELECT client_ip, ip_num, geo_id, block
FROM address_numbers JOIN blocks ON ip_num BETWEEN low_num AND high_num
WHERE geo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY size, geo_id) = 1
