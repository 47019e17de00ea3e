-- Accepted lines of the staged title.crew files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH title_crew_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.crew') AND line_no <> 1
),
title_crew_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3
    FROM title_crew_split
),
title_crew_typed AS (
    SELECT *,
           v1 AS t1,
           v2 AS t2,
           v3 AS t3
    FROM title_crew_values
),
title_crew_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CAST(NULL AS VARCHAR) AS e2,
           CAST(NULL AS VARCHAR) AS e3
    FROM title_crew_typed
),
title_crew_judged AS (
    SELECT *, 'title_crew' AS table_name,
           nf = 3 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AS loaded,
           CASE WHEN nf <> 3 THEN 'field_count' ELSE coalesce(e1, e2, e3) END AS kind,
           CASE WHEN nf = 3 THEN CASE WHEN e1 IS NOT NULL THEN 'tconst' WHEN e2 IS NOT NULL THEN 'directors' WHEN e3 IS NOT NULL THEN 'writers' END END AS "column",
           CASE WHEN nf = 3 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 END END AS position
    FROM title_crew_faults
)
SELECT t1 AS tconst, t2 AS directors, t3 AS writers
FROM title_crew_judged
WHERE loaded
