SELECT category, product, cnt FROM product_ranks WHERE pos <= 10
