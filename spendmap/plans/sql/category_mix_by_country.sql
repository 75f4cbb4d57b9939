SELECT *,
       cnt / sum(cnt) OVER (PARTITION BY geo_id) AS share,
       share / (sum(cnt) OVER (PARTITION BY category) / sum(cnt) OVER ()) AS lift
FROM (
    SELECT geo_id, category, count(*) AS cnt FROM located_sales
    WHERE category IS NOT NULL
    GROUP BY geo_id, category
)
