SELECT event_date, category, cnt,
       row_number() OVER (PARTITION BY event_date ORDER BY cnt DESC, category)::INT AS pos,
       midnight_cnt,
       CASE WHEN midnight_cnt > 0 AND row_number() OVER early <= 10
            THEN row_number() OVER early END::INT AS midnight_pos
FROM (
    SELECT purchased_at::DATE AS event_date, category, count(*) AS cnt,
           count(*) FILTER (received_at::DATE <= purchased_at::DATE) AS midnight_cnt
    FROM feed
    WHERE purchased_at IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
WINDOW early AS (PARTITION BY event_date ORDER BY midnight_cnt DESC, category)
QUALIFY pos <= 10
