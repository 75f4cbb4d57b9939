-- Halve the address space again and again until a half lies wholly inside a run.
WITH RECURSIVE halves AS (
    SELECT *, 0::BIGINT AS start, 4294967296 AS size, 0 AS prefix_len
    FROM address_runs WHERE geo_id IS NOT NULL
    UNION ALL
    SELECT low_num, high_num, geo_id, unnest([start, start + size // 2]), size // 2, prefix_len + 1
    FROM halves
    WHERE start <= high_num AND start + size > low_num
      AND NOT (start >= low_num AND start + size - 1 <= high_num)
)
SELECT concat_ws('.', start >> 24, (start >> 16) % 256, (start >> 8) % 256, start % 256)
           || '/' || prefix_len AS network,
       geo_id,
       size AS addresses
FROM halves
WHERE start >= low_num AND start + size - 1 <= high_num
