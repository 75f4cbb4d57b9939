SELECT country, total::DOUBLE AS value FROM country_spend
