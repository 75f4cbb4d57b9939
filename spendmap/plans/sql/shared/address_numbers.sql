-- The number of every valid address text that occurs.
SELECT client_ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS ip_num
FROM (
    SELECT client_ip, try_cast(string_split(client_ip, '.') AS BIGINT[]) AS o
    FROM (SELECT client_ip FROM purchases UNION SELECT client_ip FROM feed_fields)
    WHERE regexp_full_match(client_ip, '(\d{1,3}\.){3}\d{1,3}')
)
WHERE list_max(o) <= 255
