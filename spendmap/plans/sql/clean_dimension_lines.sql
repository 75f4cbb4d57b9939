SELECT source, line_no,
       CASE source WHEN 'networks' THEN fields[2] ELSE fields[1] END AS geoname_id,
       CASE source WHEN 'networks' THEN fields[1] ELSE fields[6] END AS label
FROM complete_lines
WHERE line <> header
