SELECT * FROM feed_product_ranks WHERE pos <= 10
