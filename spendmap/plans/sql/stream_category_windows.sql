SELECT window_start, category, count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, purchased_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM timely_feed
)
GROUP BY window_start, category
