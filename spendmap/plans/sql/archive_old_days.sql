SELECT dt,
       count(*) FILTER (NOT retired) AS live_cnt,
       count(*) FILTER (retired) AS archived_cnt,
       coalesce(sum(length(line)) FILTER (retired), 0)::BIGINT AS archived_chars
FROM (
    SELECT *, try_cast(dt AS DATE) IS NOT NULL AND dt >= '0001' AND dt < '2017-10-01' AS retired
    FROM feed_fields
)
GROUP BY dt
