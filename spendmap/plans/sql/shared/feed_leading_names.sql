-- The ten highest-spending country names of the feed, by the two raw files.
WITH named AS (
    SELECT b.fields[1] AS network, c.fields[6] AS name
    FROM complete_lines b JOIN complete_lines c ON b.fields[2] = c.fields[1]
    WHERE b.source = 'networks' AND c.source = 'countries'
      AND b.line <> b.header AND c.line <> c.header
), placed AS (
    SELECT client_ip, name
    FROM named
    JOIN block_bounds USING (network)
    JOIN address_numbers ON ip_num > low_num AND ip_num < high_num
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY size, name) = 1
)
SELECT coalesce(name, '') AS country, sum(amount)::DOUBLE AS value
FROM feed LEFT JOIN placed USING (client_ip)
GROUP BY country ORDER BY sum(amount) DESC NULLS LAST, country LIMIT 10
