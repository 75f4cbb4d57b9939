WITH marked AS (
    SELECT *, purchased_at > lag(purchased_at) OVER (PARTITION BY client_ip ORDER BY purchased_at)
                             + INTERVAL 30 MINUTE AS is_break
    FROM sales WHERE client_ip <> '0.0.0.0' AND purchased_at IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (is_break) OVER (PARTITION BY client_ip ORDER BY purchased_at) AS visit
    FROM marked
)
SELECT client_ip, min(purchased_at) AS session_start, max(purchased_at) AS session_end,
       count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM numbered
GROUP BY client_ip, visit
