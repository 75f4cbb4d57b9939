SELECT product, price, datetime, category, client_ip, dt FROM feed_fields
