-- Raw lines read as CSV: each field as text, and as an integer's digits where it is one.
SELECT source,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
       ) AS texts,
       list_transform(texts, lambda f: CASE WHEN regexp_full_match(f, ' *[+-]?\d+ *') THEN f END)
           AS digits
FROM raw_lines
WHERE trim(line, ' ') <> ''
  AND regexp_replace(line, '^\x{FEFF}', '') <> regexp_replace(header, '^\x{FEFF}', '')
