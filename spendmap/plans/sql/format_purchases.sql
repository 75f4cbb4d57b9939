SELECT dt,
       concat(product, ',',
              CASE WHEN price < 0 AND isfinite(price) THEN '-' END,
              try_cast(abs(price)::VARCHAR AS DECIMAL(38, 2)), ',',
              datetime, ',', category, ',', client_ip) AS line
FROM purchases
