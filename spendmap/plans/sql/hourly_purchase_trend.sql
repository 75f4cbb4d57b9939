WITH busy AS (
    SELECT date_trunc('hour', purchased_at) AS start, count(*) AS n, sum(amount) AS total
    FROM sales WHERE purchased_at IS NOT NULL GROUP BY 1
), hours AS (
    SELECT DISTINCT start::DATE + to_hours(unnest(range(24))) AS hour_start FROM busy
)
SELECT hour_start, coalesce(n, 0) AS cnt, total::DOUBLE AS spend,
       (SELECT coalesce(sum(b.n), 0)::BIGINT FROM busy b
        WHERE b.start BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start) AS cnt_24h
FROM hours LEFT JOIN busy ON start = hour_start
