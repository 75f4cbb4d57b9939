-- The ten highest-spending ids of the purchases, as far as they are locations.
SELECT geo_id, country_name, total::DOUBLE AS value
FROM (
    SELECT geo_id, sum(amount) AS total FROM located_sales
    WHERE client_ip <> '0.0.0.0'
    GROUP BY geo_id ORDER BY total DESC NULLS LAST, geo_id LIMIT 10
)
JOIN countries ON geo_id = geoname_id
