SELECT row_number() OVER (ORDER BY low_num, high_num, country, network) AS pos, *
FROM (
    SELECT network, low_num + 1 AS low_num, high_num - 1 AS high_num, country
    FROM named_networks JOIN block_bounds USING (network)
    WHERE prefix_len <= 30
)
