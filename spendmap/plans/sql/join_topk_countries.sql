SELECT * FROM leading_countries
