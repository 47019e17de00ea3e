-- Accepted lines of the staged title.akas files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH title_akas_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.akas') AND line_no <> 1
),
title_akas_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3,
           CASE WHEN f[4] IN ('\N', '') THEN NULL ELSE f[4] END AS v4,
           CASE WHEN f[5] IN ('\N', '') THEN NULL ELSE f[5] END AS v5,
           CASE WHEN f[6] IN ('\N', '') THEN NULL ELSE f[6] END AS v6,
           CASE WHEN f[7] IN ('\N', '') THEN NULL ELSE f[7] END AS v7,
           CASE WHEN f[8] IN ('\N', '') THEN NULL ELSE f[8] END AS v8
    FROM title_akas_split
),
title_akas_typed AS (
    SELECT *,
           v1 AS t1,
           CASE WHEN regexp_full_match(v2, '[+-]?[0-9]+') THEN TRY_CAST(v2 AS BIGINT) END AS t2,
           v3 AS t3,
           v4 AS t4,
           v5 AS t5,
           v6 AS t6,
           v7 AS t7,
           CASE WHEN lower(v8) IN ('1', 'true') THEN true WHEN lower(v8) IN ('0', 'false') THEN false END AS t8
    FROM title_akas_values
),
title_akas_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN v2 IS NOT NULL AND t2 IS NULL THEN 'bad_value' END AS e2,
           CASE WHEN length(v3) > 255 THEN 'too_long' END AS e3,
           CASE WHEN length(v4) > 100 THEN 'too_long' END AS e4,
           CASE WHEN length(v5) > 100 THEN 'too_long' END AS e5,
           CASE WHEN length(v6) > 255 THEN 'too_long' END AS e6,
           CASE WHEN length(v7) > 255 THEN 'too_long' END AS e7,
           CASE WHEN v8 IS NOT NULL AND t8 IS NULL THEN 'bad_value' END AS e8
    FROM title_akas_typed
),
title_akas_judged AS (
    SELECT *, 'title_akas' AS table_name,
           nf = 8 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AND e4 IS NULL AND e5 IS NULL AND e6 IS NULL AND e7 IS NULL AND e8 IS NULL AS loaded,
           CASE WHEN nf <> 8 THEN 'field_count' ELSE coalesce(e1, e2, e3, e4, e5, e6, e7, e8) END AS kind,
           CASE WHEN nf = 8 THEN CASE WHEN e1 IS NOT NULL THEN 'titleId' WHEN e2 IS NOT NULL THEN 'ordering' WHEN e3 IS NOT NULL THEN 'title' WHEN e4 IS NOT NULL THEN 'region' WHEN e5 IS NOT NULL THEN 'language' WHEN e6 IS NOT NULL THEN 'types' WHEN e7 IS NOT NULL THEN 'attributes' WHEN e8 IS NOT NULL THEN 'isOriginalTitle' END END AS "column",
           CASE WHEN nf = 8 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 WHEN e4 IS NOT NULL THEN 4 WHEN e5 IS NOT NULL THEN 5 WHEN e6 IS NOT NULL THEN 6 WHEN e7 IS NOT NULL THEN 7 WHEN e8 IS NOT NULL THEN 8 END END AS position
    FROM title_akas_faults
)
SELECT t1 AS titleId, t2 AS ordering, t3 AS title, t4 AS region, t5 AS language, t6 AS types, t7 AS attributes, t8 AS isOriginalTitle
FROM title_akas_judged
WHERE loaded
