-- The clients' timed purchases of products, each with the other product bought right after it.
SELECT item,
       CASE WHEN lead(item) OVER path <> item
                 AND lead(purchased_at) OVER path <= purchased_at + INTERVAL 30 MINUTE
            THEN lead(item) OVER path END AS next_item
FROM (
    SELECT client_ip, purchased_at, {'category': category, 'product': product} AS item
    FROM sales
    WHERE client_ip <> '0.0.0.0' AND purchased_at IS NOT NULL
      AND category IS NOT NULL AND product IS NOT NULL
)
WINDOW path AS (PARTITION BY client_ip ORDER BY purchased_at, item)
