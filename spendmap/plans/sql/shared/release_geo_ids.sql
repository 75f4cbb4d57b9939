-- The id rule applied to every address in every release.
SELECT release_date, client_ip, geo_id
FROM release_rows
JOIN block_bounds USING (network)
JOIN address_numbers ON ip_num BETWEEN low_num AND high_num
WHERE geo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY release_date, client_ip ORDER BY size, geo_id) = 1
