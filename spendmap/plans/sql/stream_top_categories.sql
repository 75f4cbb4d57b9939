SELECT * FROM feed_leading_categories
