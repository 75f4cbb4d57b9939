SELECT product, price, datetime, category, client_ip, dt FROM feed_fields
WHERE dt BETWEEN '2017-10-01' AND '2017-10-07'
