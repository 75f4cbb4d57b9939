SELECT dt, category, product, count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM (
    SELECT dt, category, product, amount FROM sales
    UNION ALL SELECT dt, category, product, amount FROM feed
)
GROUP BY dt, category, product
