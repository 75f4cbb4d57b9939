SELECT dt, geo_id, country_name, sum(amount)::DOUBLE AS spend,
       row_number() OVER (PARTITION BY dt ORDER BY sum(amount) DESC NULLS LAST, geo_id)::INT AS pos
FROM located_sales JOIN countries ON geo_id = geoname_id
WHERE dt IS NOT NULL AND client_ip <> '0.0.0.0'
GROUP BY dt, geo_id, country_name
QUALIFY pos <= 10
