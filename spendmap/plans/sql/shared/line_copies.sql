-- How often each folder should hold each line, and how often it does.
SELECT dt, line, sum(sent)::BIGINT AS sent, sum(1 - sent)::BIGINT AS landed
FROM (
    SELECT dt, line, 1 AS sent FROM feed_fields
    UNION ALL
    SELECT CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN dt END, line, 0
    FROM landed_lines
)
GROUP BY dt, line
