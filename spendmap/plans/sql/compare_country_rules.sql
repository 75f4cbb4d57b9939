SELECT geo_id, coalesce(a.country, '') AS country,
       coalesce(a.country, '') = coalesce(country_name, '') AS agree,
       count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM located_sales
LEFT JOIN address_countries a USING (client_ip)
LEFT JOIN countries ON geoname_id = geo_id
GROUP BY 1, 2, 3
