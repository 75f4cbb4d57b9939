SELECT line_no, product, price, datetime, category, client_ip FROM feed_fields
