-- The location file as typed rows.
SELECT try_cast(digits[1] AS BIGINT) AS geoname_id,
       texts[2] AS locale_code,
       texts[3] AS continent_code,
       texts[4] AS continent_name,
       texts[5] AS country_iso_code,
       texts[6] AS country_name
FROM csv_records
WHERE source = 'countries'
