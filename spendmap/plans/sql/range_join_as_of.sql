SELECT product, price, datetime, category, client_ip, dt, release_date,
       coalesce(geo_id, 0) AS geo_id
FROM (
    SELECT *,
           (SELECT max(release_date) FROM release_periods WHERE release_date <= purchased_at::DATE)
               AS release_date
    FROM sales
)
LEFT JOIN release_geo_ids USING (release_date, client_ip)
