-- Blocks whose own location has a name.
SELECT network, country_name AS country
FROM networks JOIN countries USING (geoname_id)
WHERE country_name <> ''
