SELECT geo_id, block, count(*) AS cnt, count(DISTINCT ip_num) AS addresses,
       sum(amount)::DOUBLE AS spend,
       row_number() OVER (PARTITION BY geo_id ORDER BY sum(amount) DESC NULLS LAST, block)::INT
           AS pos
FROM sales JOIN address_blocks USING (client_ip)
GROUP BY geo_id, block
QUALIFY pos <= 10
