SELECT event_date, count(*) AS cnt, count(*) FILTER (delay < 0) AS early_cnt,
       count(*) FILTER (received_at::DATE > event_date) AS after_day_cnt,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (
    SELECT received_at, purchased_at::DATE AS event_date,
           date_diff('second', purchased_at, date_trunc('second', received_at)) AS delay
    FROM feed WHERE purchased_at IS NOT NULL
)
GROUP BY event_date
