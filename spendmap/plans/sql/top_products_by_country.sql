SELECT geo_id, category, product, count(*) AS cnt,
       row_number() OVER (PARTITION BY geo_id ORDER BY cnt DESC, category, product)::INT AS pos
FROM located_sales
WHERE category IS NOT NULL AND product IS NOT NULL
GROUP BY geo_id, category, product
QUALIFY pos <= 10
