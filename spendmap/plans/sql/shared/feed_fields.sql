-- Feed lines cut into their fields.
SELECT line_no, received_at, line,
       fields[1] AS product,
       CASE WHEN regexp_full_match(fields[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(fields[2] AS DOUBLE))
            THEN try_cast(fields[2] AS DOUBLE) END AS price,
       fields[3] AS datetime,
       fields[4] AS category,
       fields[5] AS client_ip,
       nullif(regexp_extract(line, '\d{4}-\d{2}-\d{2}'), '') AS dt
FROM (SELECT *, string_split(line, ',') AS fields FROM purchase_lines)
