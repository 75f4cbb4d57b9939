SELECT line_no, product, price, purchased_at, category, client_ip,
       coalesce(geo_id, 0) AS geo_id, continent_name, country_name, dt
FROM feed
LEFT JOIN address_blocks USING (client_ip)
LEFT JOIN countries ON geoname_id = coalesce(geo_id, 0)
