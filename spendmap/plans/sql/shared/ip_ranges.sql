-- The range table.
SELECT network, low, high, low_num, high_num, geo_id AS geoname_id
FROM blocks
WHERE geo_id IS NOT NULL
