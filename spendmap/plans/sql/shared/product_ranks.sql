-- All products of the purchases, numbered within their categories.
SELECT category, product, count(product) AS cnt,
       row_number() OVER (PARTITION BY category ORDER BY cnt DESC, product NULLS FIRST)::INT AS pos
FROM purchases
GROUP BY category, product
