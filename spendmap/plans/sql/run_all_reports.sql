SELECT 'top10categories' AS report, * FROM feed_leading_categories
UNION ALL BY NAME
SELECT 'top10products' AS report, category, product, cnt FROM feed_product_ranks WHERE pos <= 10
UNION ALL BY NAME
SELECT 'top10countries' AS report, * FROM feed_leading_names
