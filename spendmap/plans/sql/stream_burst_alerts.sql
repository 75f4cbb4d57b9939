WITH paced AS (
    SELECT line_no, client_ip, received_at,
           lag(received_at, 4) OVER (PARTITION BY client_ip ORDER BY received_at, line_no)
               AS burst_start,
           (burst_start >= received_at - INTERVAL 60 SECOND) IS TRUE AS is_fast
    FROM feed_fields WHERE client_ip <> '0.0.0.0'
)
SELECT line_no, client_ip, received_at, burst_start
FROM paced
QUALIFY is_fast
    AND NOT lag(is_fast, 1, false) OVER (PARTITION BY client_ip ORDER BY received_at, line_no)
