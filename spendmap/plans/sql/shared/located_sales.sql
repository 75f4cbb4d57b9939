-- Purchases with their geo id.
SELECT sales.*, coalesce(geo_id, 0) AS geo_id
FROM sales LEFT JOIN address_blocks USING (client_ip)
