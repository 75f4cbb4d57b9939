SELECT category, count(category) AS cnt FROM purchases GROUP BY category
