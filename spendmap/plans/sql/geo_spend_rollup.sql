SELECT CASE grouping(continent_name, geo_id) WHEN 0 THEN 'country' WHEN 1 THEN 'continent'
            ELSE 'total' END AS level,
       continent_name, geo_id, country_name, count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM located_sales LEFT JOIN countries ON geo_id = geoname_id
GROUP BY GROUPING SETS ((continent_name, geo_id, country_name), (continent_name), ())
