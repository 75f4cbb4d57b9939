-- The bounds of every valid block text that occurs.
SELECT *,
       concat_ws('.', low_num >> 24, (low_num >> 16) % 256, (low_num >> 8) % 256, low_num % 256)
           AS low,
       concat_ws('.', high_num >> 24, (high_num >> 16) % 256, (high_num >> 8) % 256, high_num % 256)
           AS high,
       low || '/' || prefix_len AS block
FROM (
    SELECT network,
           n[5] AS prefix_len,
           ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] AS written_num,
           4294967296 >> least(n[5], 32) AS size,
           written_num // size * size AS low_num,
           low_num + size - 1 AS high_num
    FROM (
        SELECT network, try_cast(regexp_split_to_array(network, '[./]') AS BIGINT[]) AS n
        FROM (
            SELECT network FROM networks
            UNION SELECT network FROM network_releases
            UNION SELECT fields[1] FROM complete_lines
            UNION SELECT network FROM loaded_networks
        )
        WHERE regexp_full_match(network, '(\d{1,3}\.){3}\d{1,3}/\d{1,3}')
    )
    WHERE list_max(n) <= 255 AND n[5] <= 32
)
