SELECT * FROM product_ranks WHERE pos <= 10
