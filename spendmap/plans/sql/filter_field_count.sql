SELECT line_no, fields[2] AS geoname_id, fields[1] AS label
FROM complete_lines
WHERE source = 'networks'
