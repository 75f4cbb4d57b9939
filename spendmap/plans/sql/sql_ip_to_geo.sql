SELECT geo_id, count(*) AS cnt, sum(amount)::DOUBLE AS value
FROM located_sales
WHERE client_ip <> '0.0.0.0'
GROUP BY geo_id
