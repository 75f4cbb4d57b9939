SELECT CASE WHEN client_ip IS NOT NULL THEN coalesce(subnet || '.0', '') END AS low,
       CASE WHEN client_ip IS NOT NULL THEN coalesce(subnet || '.255', '') END AS high,
       ip_num // 256 * 256 AS low_num,
       geo_id, count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM (
    SELECT *, (ip_num >> 24) || '.' || (ip_num >> 16) % 256 || '.' || (ip_num >> 8) % 256 AS subnet
    FROM located_sales LEFT JOIN address_numbers USING (client_ip)
)
GROUP BY ALL
