WITH newest AS (
    SELECT * FROM release_geo_ids WHERE release_date = (SELECT max(release_date) FROM release_rows)
)
SELECT located_sales.geo_id AS old_geo_id, coalesce(newest.geo_id, 0) AS new_geo_id,
       count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM located_sales LEFT JOIN newest USING (client_ip)
GROUP BY 1, 2
