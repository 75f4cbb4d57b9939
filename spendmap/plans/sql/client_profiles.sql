WITH favourites AS (
    SELECT client_ip, category AS top_category FROM purchases
    WHERE category IS NOT NULL
    GROUP BY client_ip, category
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY count(*) DESC, category) = 1
)
SELECT client_ip, count(*) AS cnt, sum(amount)::DOUBLE AS spend,
       min(purchased_at) AS first_at, max(purchased_at) AS last_at,
       count(DISTINCT purchased_at::DATE) AS active_days, top_category
FROM sales LEFT JOIN favourites USING (client_ip)
WHERE client_ip <> '0.0.0.0'
GROUP BY client_ip, top_category
