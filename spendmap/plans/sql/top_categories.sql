SELECT * FROM leading_categories
