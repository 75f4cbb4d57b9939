SELECT line_no, client_ip, release_date, coalesce(geo_id, 0) AS geo_id
FROM (
    SELECT *,
           (SELECT max(release_date) FROM release_periods WHERE release_date <= received_at::DATE)
               AS release_date
    FROM feed_fields
)
LEFT JOIN release_geo_ids USING (release_date, client_ip)
