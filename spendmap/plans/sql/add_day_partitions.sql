SELECT dt, count(*) AS cnt FROM feed_fields
WHERE dt BETWEEN '2017-10-01' AND '2017-10-07'
GROUP BY dt
