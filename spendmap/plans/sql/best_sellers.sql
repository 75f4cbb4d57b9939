SELECT category, product, cnt FROM product_ranks
ORDER BY cnt DESC, category NULLS FIRST, product NULLS FIRST LIMIT 10
