-- Data lines split on every tab, \N fields as NULL.
SELECT file, CAST(line_no AS BIGINT) AS line_no,
       list_transform(string_split(line, chr(9)), lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS fields
FROM staged_lines
WHERE line_no <> 1
