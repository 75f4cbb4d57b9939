WITH ranks AS (
    SELECT dt, day, category, count(*) AS cnt,
           row_number() OVER (PARTITION BY dt ORDER BY cnt DESC, category)::INT AS pos
    FROM sales
    WHERE day IS NOT NULL AND category IS NOT NULL
    GROUP BY dt, day, category
)
SELECT r.dt, r.category, r.cnt, r.pos, earlier.pos AS previous_pos
FROM ranks r LEFT JOIN ranks earlier ON earlier.category = r.category AND earlier.day = r.day - 1
WHERE r.pos <= 10
