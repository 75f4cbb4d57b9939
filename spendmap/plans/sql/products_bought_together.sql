WITH items AS (
    SELECT client_ip, dt, category, product, count(*) OVER (PARTITION BY category, product) AS own
    FROM purchases
    WHERE client_ip <> '0.0.0.0' AND dt IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL
    GROUP BY client_ip, dt, category, product
), total AS (
    SELECT count(DISTINCT (client_ip, dt)) AS n FROM items
)
SELECT a.category AS category_a, a.product AS product_a,
       b.category AS category_b, b.product AS product_b,
       count(*) AS baskets, count(*) * (SELECT n FROM total) / (a.own * b.own) AS lift
FROM items a JOIN items b USING (client_ip, dt)
WHERE (a.category, a.product) < (b.category, b.product)
GROUP BY a.category, a.product, a.own, b.category, b.product, b.own
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM total)
