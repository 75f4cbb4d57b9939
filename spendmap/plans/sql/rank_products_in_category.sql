SELECT *,
       row_number() OVER best_first::INT AS pos,
       sum(cnt) OVER best_first / sum(cnt) OVER (PARTITION BY category) AS running_share
FROM (
    SELECT category, product, count(*) AS cnt, sum(amount)::DOUBLE AS spend FROM sales
    WHERE category IS NOT NULL AND product IS NOT NULL
    GROUP BY category, product
)
WINDOW best_first AS (PARTITION BY category ORDER BY cnt DESC, product)
