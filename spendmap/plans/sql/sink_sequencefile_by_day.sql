SELECT dt, count(*) AS cnt FROM feed_fields GROUP BY dt
