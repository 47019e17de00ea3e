-- Accepted lines of the staged title.basics files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH title_basics_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.basics') AND line_no <> 1
),
title_basics_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3,
           CASE WHEN f[4] IN ('\N', '') THEN NULL ELSE f[4] END AS v4,
           CASE WHEN f[5] IN ('\N', '') THEN NULL ELSE f[5] END AS v5,
           CASE WHEN f[6] IN ('\N', '') THEN NULL ELSE f[6] END AS v6,
           CASE WHEN f[7] IN ('\N', '') THEN NULL ELSE f[7] END AS v7,
           CASE WHEN f[8] IN ('\N', '') THEN NULL ELSE f[8] END AS v8,
           CASE WHEN f[9] IN ('\N', '') THEN NULL ELSE f[9] END AS v9,
           CASE WHEN f[10] IN ('\N', '') THEN NULL ELSE f[10] END AS v10
    FROM title_basics_split
),
title_basics_typed AS (
    SELECT *,
           v1 AS t1,
           v2 AS t2,
           v3 AS t3,
           v4 AS t4,
           CASE WHEN lower(v5) IN ('1', 'true') THEN true WHEN lower(v5) IN ('0', 'false') THEN false END AS t5,
           CASE WHEN regexp_full_match(v6, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v6 AS DATE) END AS t6,
           CASE WHEN regexp_full_match(v7, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v7 AS DATE) END AS t7,
           CASE WHEN regexp_full_match(v8, '[+-]?[0-9]+') THEN TRY_CAST(v8 AS BIGINT) END AS t8,
           v9 AS t9,
           CASE WHEN regexp_full_match(v10, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(v10, 12, 2) < '24' THEN TRY_CAST(replace(v10, 'T', ' ') AS TIMESTAMP) END AS t10
    FROM title_basics_values
),
title_basics_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN length(v2) > 40 THEN 'too_long' END AS e2,
           CASE WHEN length(v3) > 255 THEN 'too_long' END AS e3,
           CASE WHEN length(v4) > 255 THEN 'too_long' END AS e4,
           CASE WHEN v5 IS NOT NULL AND t5 IS NULL THEN 'bad_value' END AS e5,
           CASE WHEN v6 IS NOT NULL AND t6 IS NULL THEN 'bad_value' END AS e6,
           CASE WHEN v7 IS NOT NULL AND t7 IS NULL THEN 'bad_value' END AS e7,
           CASE WHEN v8 IS NOT NULL AND t8 IS NULL THEN 'bad_value' END AS e8,
           CASE WHEN length(v9) > 255 THEN 'too_long' END AS e9,
           CASE WHEN v10 IS NOT NULL AND t10 IS NULL THEN 'bad_value' END AS e10
    FROM title_basics_typed
),
title_basics_judged AS (
    SELECT *, 'title_basics' AS table_name,
           nf = 10 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AND e4 IS NULL AND e5 IS NULL AND e6 IS NULL AND e7 IS NULL AND e8 IS NULL AND e9 IS NULL AND e10 IS NULL AS loaded,
           CASE WHEN nf <> 10 THEN 'field_count' ELSE coalesce(e1, e2, e3, e4, e5, e6, e7, e8, e9, e10) END AS kind,
           CASE WHEN nf = 10 THEN CASE WHEN e1 IS NOT NULL THEN 'tconst' WHEN e2 IS NOT NULL THEN 'titleType' WHEN e3 IS NOT NULL THEN 'primaryTitle' WHEN e4 IS NOT NULL THEN 'originalTitle' WHEN e5 IS NOT NULL THEN 'isAdult' WHEN e6 IS NOT NULL THEN 'startDate' WHEN e7 IS NOT NULL THEN 'endDate' WHEN e8 IS NOT NULL THEN 'runtimeMinutes' WHEN e9 IS NOT NULL THEN 'genres' WHEN e10 IS NOT NULL THEN 'lastUpdate' END END AS "column",
           CASE WHEN nf = 10 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 WHEN e4 IS NOT NULL THEN 4 WHEN e5 IS NOT NULL THEN 5 WHEN e6 IS NOT NULL THEN 6 WHEN e7 IS NOT NULL THEN 7 WHEN e8 IS NOT NULL THEN 8 WHEN e9 IS NOT NULL THEN 9 WHEN e10 IS NOT NULL THEN 10 END END AS position
    FROM title_basics_faults
)
SELECT t1 AS tconst, t2 AS titleType, t3 AS primaryTitle, t4 AS originalTitle, t5 AS isAdult, t6 AS startDate, t7 AS endDate, t8 AS runtimeMinutes, t9 AS genres, t10 AS lastUpdate
FROM title_basics_judged
WHERE loaded
