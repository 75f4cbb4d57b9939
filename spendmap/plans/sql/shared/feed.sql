-- Feed lines with their exact amount, and their time where it is real.
SELECT *,
       try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS amount,
       CASE WHEN strftime(try_cast(datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = datetime
                 AND length(datetime) = 19 AND datetime >= '0001'
            THEN try_cast(datetime AS TIMESTAMP) END AS purchased_at
FROM feed_fields
