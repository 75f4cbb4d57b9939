SELECT country, total::DOUBLE AS value FROM country_spend
ORDER BY total DESC NULLS LAST, country LIMIT 10
