SELECT category, product, cnt, pos::BIGINT AS pos FROM product_ranks
