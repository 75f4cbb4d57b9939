-- Purchases with their exact amount, and their time and day where these are real.
SELECT *,
       try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS amount,
       CASE WHEN strftime(try_cast(datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = datetime
                 AND length(datetime) = 19 AND datetime >= '0001'
            THEN try_cast(datetime AS TIMESTAMP) END AS purchased_at,
       CASE WHEN strftime(try_cast(dt AS DATE), '%Y-%m-%d') = dt
                 AND length(dt) = 10 AND dt >= '0001'
            THEN try_cast(dt AS DATE) END AS day
FROM purchases
