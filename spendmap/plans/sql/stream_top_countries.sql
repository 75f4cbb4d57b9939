SELECT * FROM feed_leading_countries
