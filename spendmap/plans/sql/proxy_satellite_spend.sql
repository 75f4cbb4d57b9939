WITH kinds AS (
    SELECT client_ip,
           CASE WHEN bool_or(is_anonymous_proxy = 1) THEN 'proxy'
                WHEN bool_or(is_satellite_provider = 1) THEN 'satellite'
                ELSE 'plain' END AS kind
    FROM address_numbers JOIN blocks ON ip_num BETWEEN low_num AND high_num
    GROUP BY client_ip, size
    QUALIFY size = min(size) OVER (PARTITION BY client_ip)
)
SELECT dt, coalesce(kind, 'unmatched') AS access, count(*) AS cnt, sum(amount)::DOUBLE AS spend
FROM sales LEFT JOIN kinds USING (client_ip)
GROUP BY ALL
