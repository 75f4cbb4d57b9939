SELECT purchases.*, coalesce(country, '') AS country
FROM purchases LEFT JOIN address_countries USING (client_ip)
