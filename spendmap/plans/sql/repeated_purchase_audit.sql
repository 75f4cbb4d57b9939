SELECT dt, category, count(*) AS cnt, count(*) FILTER (copy_no > 1) AS extra_cnt,
       (sum(amount) FILTER (copy_no > 1))::DOUBLE AS extra_spend
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY product, price, datetime, category, client_ip, dt)
               AS copy_no
    FROM sales
)
GROUP BY dt, category
