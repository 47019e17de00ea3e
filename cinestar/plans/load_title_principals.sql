-- Accepted lines of the staged title.principals files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH title_principals_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.principals') AND line_no <> 1
),
title_principals_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3,
           CASE WHEN f[4] IN ('\N', '') THEN NULL ELSE f[4] END AS v4,
           CASE WHEN f[5] IN ('\N', '') THEN NULL ELSE f[5] END AS v5,
           CASE WHEN f[6] IN ('\N', '') THEN NULL ELSE f[6] END AS v6
    FROM title_principals_split
),
title_principals_typed AS (
    SELECT *,
           v1 AS t1,
           CASE WHEN regexp_full_match(v2, '[+-]?[0-9]+') THEN TRY_CAST(v2 AS BIGINT) END AS t2,
           v3 AS t3,
           v4 AS t4,
           v5 AS t5,
           v6 AS t6
    FROM title_principals_values
),
title_principals_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN v2 IS NOT NULL AND t2 IS NULL THEN 'bad_value' END AS e2,
           CASE WHEN length(v3) > 15 THEN 'too_long' END AS e3,
           CASE WHEN length(v4) > 40 THEN 'too_long' END AS e4,
           CASE WHEN length(v5) > 255 THEN 'too_long' END AS e5,
           CASE WHEN length(v6) > 255 THEN 'too_long' END AS e6
    FROM title_principals_typed
),
title_principals_judged AS (
    SELECT *, 'title_principals' AS table_name,
           nf = 6 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AND e4 IS NULL AND e5 IS NULL AND e6 IS NULL AS loaded,
           CASE WHEN nf <> 6 THEN 'field_count' ELSE coalesce(e1, e2, e3, e4, e5, e6) END AS kind,
           CASE WHEN nf = 6 THEN CASE WHEN e1 IS NOT NULL THEN 'tconst' WHEN e2 IS NOT NULL THEN 'ordering' WHEN e3 IS NOT NULL THEN 'nconst' WHEN e4 IS NOT NULL THEN 'category' WHEN e5 IS NOT NULL THEN 'job' WHEN e6 IS NOT NULL THEN 'characters' END END AS "column",
           CASE WHEN nf = 6 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 WHEN e4 IS NOT NULL THEN 4 WHEN e5 IS NOT NULL THEN 5 WHEN e6 IS NOT NULL THEN 6 END END AS position
    FROM title_principals_faults
)
SELECT t1 AS tconst, t2 AS ordering, t3 AS nconst, t4 AS category, t5 AS job, t6 AS characters
FROM title_principals_judged
WHERE loaded
