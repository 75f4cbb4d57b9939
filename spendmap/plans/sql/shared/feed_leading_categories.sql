-- The ten most frequent categories of the feed.
SELECT category, count(category) AS cnt FROM feed_fields
GROUP BY category ORDER BY cnt DESC, category NULLS FIRST LIMIT 10
