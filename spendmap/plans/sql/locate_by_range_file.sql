SELECT product, price, datetime, category, client_ip, dt, geo_id FROM located_sales
