SELECT network, problem, count(*) AS cnt
FROM (
    SELECT network, unnest([
        CASE WHEN low_num IS NULL THEN 'malformed' END,
        CASE WHEN low_num <> written_num THEN 'host_bits' END,
        CASE WHEN list_count(ids) = 0 THEN 'no_geo_id' END,
        CASE WHEN NOT list_has_all(known, ids) THEN 'unknown_geo_id' END,
        CASE WHEN (is_anonymous_proxy IN (0, 1) AND is_satellite_provider IN (0, 1)) IS NOT TRUE
             THEN 'bad_flag' END,
        CASE WHEN listings > 1 THEN 'repeated' END
    ]) AS problem
    FROM (
        SELECT *,
               [geoname_id, registered_country_geoname_id, represented_country_geoname_id] AS ids,
               (SELECT coalesce(list(c.geoname_id), []) FROM countries c) AS known,
               count(network) OVER (PARTITION BY network) AS listings
        FROM networks LEFT JOIN block_bounds USING (network)
    )
)
WHERE problem IS NOT NULL
GROUP BY network, problem
