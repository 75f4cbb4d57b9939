SELECT network,
       coalesce(geoname_id, registered_country_geoname_id, represented_country_geoname_id) AS geo_id
FROM networks
WHERE geo_id IS NOT NULL
