-- The block file as typed rows.
SELECT texts[1] AS network,
       try_cast(digits[2] AS BIGINT) AS geoname_id,
       try_cast(digits[3] AS BIGINT) AS registered_country_geoname_id,
       try_cast(digits[4] AS BIGINT) AS represented_country_geoname_id,
       try_cast(digits[5] AS INT) AS is_anonymous_proxy,
       try_cast(digits[6] AS INT) AS is_satellite_provider
FROM csv_records
WHERE source = 'networks'
