SELECT low_num, high_num, count(ip_num) AS cnt, count(DISTINCT ip_num) AS addresses,
       sum(amount)::DOUBLE AS spend
FROM address_runs
LEFT JOIN (SELECT ip_num, amount FROM sales JOIN address_numbers USING (client_ip))
    ON ip_num BETWEEN low_num AND high_num
WHERE geo_id IS NULL
GROUP BY low_num, high_num
