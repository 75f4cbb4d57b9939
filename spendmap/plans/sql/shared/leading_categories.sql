-- The ten most frequent categories of the purchases.
SELECT category, count(category) AS cnt FROM purchases
GROUP BY category ORDER BY cnt DESC, category NULLS FIRST LIMIT 10
