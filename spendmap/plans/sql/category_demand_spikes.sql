SELECT category, date_trunc('hour', purchased_at) AS hour_start, count(*) AS cnt,
       coalesce(sum(count(*)) OVER (
           PARTITION BY category ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0)::BIGINT AS previous_cnt
FROM sales
WHERE category IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY category, hour_start
QUALIFY cnt >= 10 AND 6 * cnt > previous_cnt
