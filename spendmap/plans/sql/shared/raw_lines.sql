-- The lines of both raw files, each beside its file's header.
SELECT *, first(line) OVER (PARTITION BY source ORDER BY line_no) AS header
FROM (
    SELECT 'networks' AS source, line_no, line FROM network_lines
    UNION ALL SELECT 'countries', line_no, line FROM country_lines
)
