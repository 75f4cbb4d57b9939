WITH listed AS (
    SELECT block, low_num, high_num, list(geo_id) AS ids FROM blocks
    WHERE geo_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.block AS outer_block, i.block AS inner_block, list_unique(o.ids || i.ids) > 1 AS conflict
FROM listed o JOIN listed i ON o.low_num <= i.low_num AND i.high_num <= o.high_num
WHERE o.block <> i.block OR len(i.ids) > 1
