SELECT category, product, cnt FROM product_ranks
