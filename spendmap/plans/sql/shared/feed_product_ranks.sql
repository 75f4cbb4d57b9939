-- All products of the feed, numbered within their categories.
SELECT category, product, count(*) AS cnt,
       row_number() OVER (PARTITION BY category ORDER BY cnt DESC, product)::INT AS pos
FROM feed_fields
GROUP BY category, product
