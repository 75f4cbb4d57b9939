SELECT {'name': product, 'category': category} AS product, price, datetime AS date, client_ip
FROM purchases
