-- The ten highest-spending ids of the feed, as far as they are locations.
SELECT geo_id, country_name, total::DOUBLE AS value
FROM (
    SELECT coalesce(geo_id, 0) AS geo_id, sum(amount) AS total
    FROM feed LEFT JOIN address_blocks USING (client_ip)
    WHERE client_ip <> '0.0.0.0'
    GROUP BY 1 ORDER BY total DESC NULLS LAST, 1 LIMIT 10
)
JOIN countries ON geo_id = geoname_id
