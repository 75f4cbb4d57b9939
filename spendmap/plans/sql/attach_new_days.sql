SELECT dt,
       CASE WHEN dt BETWEEN '2017-10-01' AND '2017-10-07' THEN 'known'
            WHEN try_cast(dt AS DATE) IS NULL OR dt < '0001' THEN 'rejected'
            ELSE 'added' END AS status,
       CASE WHEN status = 'rejected' THEN 0 ELSE count(*) END AS cnt
FROM feed_fields
WHERE dt IS NOT NULL
GROUP BY dt
