WITH listed AS (
    SELECT release_no, network, min(geo_id) AS geo_id,
           list_sort(list(DISTINCT [
               geoname_id, registered_country_geoname_id, represented_country_geoname_id,
               is_anonymous_proxy, is_satellite_provider
           ]::VARCHAR)) AS variants
    FROM release_rows JOIN release_periods USING (release_date)
    GROUP BY release_no, network
)
SELECT release_date,
       coalesce(later.network, earlier.network) AS network,
       CASE WHEN earlier.network IS NULL THEN 'added'
            WHEN later.network IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.geo_id AS old_geo_id,
       later.geo_id AS new_geo_id
FROM listed earlier
FULL JOIN listed later
    ON later.network = earlier.network AND later.release_no = earlier.release_no + 1
JOIN release_periods p ON p.release_no = coalesce(later.release_no, earlier.release_no + 1)
WHERE p.release_no > 1 AND earlier.variants IS DISTINCT FROM later.variants
