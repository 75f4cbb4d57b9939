WITH quartiles AS (
    SELECT category, product,
           list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS lower,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS upper
    FROM sales
    WHERE amount IS NOT NULL
    GROUP BY category, product
    HAVING count(*) >= 20
)
SELECT product, price, datetime, category, client_ip, dt, lower::DOUBLE AS q1, upper::DOUBLE AS q3
FROM sales JOIN quartiles USING (category, product)
WHERE amount < lower - 3 * (upper::DECIMAL(24, 2) - lower)
   OR amount > upper + 3 * (upper::DECIMAL(24, 2) - lower)
