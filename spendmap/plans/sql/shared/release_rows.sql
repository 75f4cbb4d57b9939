-- The rows of all releases, with their best id.
SELECT *,
       coalesce(geoname_id, registered_country_geoname_id, represented_country_geoname_id) AS geo_id
FROM network_releases
