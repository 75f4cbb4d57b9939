SELECT country_name, value FROM leading_countries
