-- All rows of networks with whole-block and host bounds.
SELECT network,
       CASE WHEN network IS NOT NULL THEN coalesce(low, '') END AS low,
       CASE WHEN network IS NOT NULL THEN coalesce(high, '') END AS high,
       low_num,
       high_num,
       CASE WHEN prefix_len > 30 THEN 0 ELSE low_num + 1 END AS host_low_num,
       CASE WHEN prefix_len > 30 THEN 0 ELSE high_num - 1 END AS host_high_num
FROM networks LEFT JOIN block_bounds USING (network)
