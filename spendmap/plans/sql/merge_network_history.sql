WITH listed AS (
    SELECT release_date, network, min(geo_id) AS geo_id FROM release_rows GROUP BY ALL
), runs AS (
    SELECT *,
           release_no - row_number() OVER (PARTITION BY network, geo_id ORDER BY release_no) AS run
    FROM listed JOIN release_periods USING (release_date)
)
SELECT network, min(release_date) AS valid_from,
       last(next_date ORDER BY release_date) AS valid_to, geo_id
FROM runs
GROUP BY network, geo_id, run
