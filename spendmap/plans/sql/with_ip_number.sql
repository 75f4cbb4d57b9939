SELECT purchases.*, ip_num FROM purchases LEFT JOIN address_numbers USING (client_ip)
