-- Raw lines with exactly six fields once they are trimmed and lose their empty last fields.
SELECT *,
       string_split(rtrim(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ','), ',')
           AS fields
FROM raw_lines
WHERE len(fields) = 6
