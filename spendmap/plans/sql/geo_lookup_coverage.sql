SELECT dt,
       CASE WHEN coalesce(client_ip, '') = '' THEN 'missing'
            WHEN client_ip = '0.0.0.0' THEN 'placeholder'
            WHEN a.ip_num IS NULL THEN 'malformed'
            WHEN NOT EXISTS (SELECT 1 FROM blocks WHERE a.ip_num BETWEEN low_num AND high_num)
                THEN 'no_block'
            WHEN geo_id IS NULL THEN 'no_geo_id'
            WHEN geoname_id IS NULL THEN 'unknown_location'
            WHEN coalesce(country_name, '') = '' THEN 'unnamed_location'
            ELSE 'named' END AS outcome,
       count(*) AS cnt,
       sum(amount)::DOUBLE AS spend
FROM sales
LEFT JOIN address_numbers a USING (client_ip)
LEFT JOIN address_blocks USING (client_ip)
LEFT JOIN countries ON geoname_id = geo_id
GROUP BY 1, 2
