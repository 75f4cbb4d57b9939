SELECT dt, category, count(*) AS cnt, sum(amount)::DOUBLE AS spend FROM feed GROUP BY dt, category
