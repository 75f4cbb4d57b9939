-- Spend by the name rule.
SELECT coalesce(country, '') AS country, sum(amount) AS total
FROM sales LEFT JOIN address_countries USING (client_ip)
GROUP BY 1
