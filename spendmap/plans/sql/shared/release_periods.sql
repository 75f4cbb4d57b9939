-- The releases, numbered, each with the date of the next one.
SELECT release_date,
       row_number() OVER (ORDER BY release_date) AS release_no,
       lead(release_date) OVER (ORDER BY release_date) AS next_date
FROM (SELECT DISTINCT release_date FROM network_releases)
