-- All addresses as maximal runs with one geo id, or with none.
WITH cuts AS (
    SELECT low_num AS start FROM ip_ranges
    UNION SELECT high_num + 1 FROM ip_ranges
    UNION SELECT unnest([0, 4294967296])
), pieces AS (
    SELECT start, lead(start) OVER (ORDER BY start) - 1 AS finish FROM cuts
), owned AS (
    SELECT start, finish, geoname_id AS geo_id
    FROM pieces LEFT JOIN ip_ranges ON start BETWEEN low_num AND high_num
    WHERE finish IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY high_num - low_num, geoname_id) = 1
), islands AS (
    SELECT *, row_number() OVER (ORDER BY start)
              - row_number() OVER (PARTITION BY geo_id ORDER BY start) AS island
    FROM owned
)
SELECT min(start) AS low_num, max(finish) AS high_num, geo_id FROM islands GROUP BY geo_id, island
