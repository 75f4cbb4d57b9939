-- The rows of networks that hold a valid block.
SELECT *,
       coalesce(geoname_id, registered_country_geoname_id, represented_country_geoname_id) AS geo_id
FROM networks JOIN block_bounds USING (network)
