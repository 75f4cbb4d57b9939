SELECT line_no,
       CASE WHEN len(string_split(line, ',')) < 5 THEN 'short'
            WHEN product = '' THEN 'no_product'
            WHEN price IS NULL THEN 'bad_price'
            WHEN purchased_at IS NULL THEN 'bad_datetime'
            WHEN category = '' THEN 'no_category'
            WHEN ip_num IS NULL THEN 'bad_ip'
            ELSE 'ok' END AS status
FROM feed LEFT JOIN address_numbers USING (client_ip)
