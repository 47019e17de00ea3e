-- Accepted lines of the staged name.basics files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH name_basics_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'name.basics') AND line_no <> 1
),
name_basics_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3,
           CASE WHEN f[4] IN ('\N', '') THEN NULL ELSE f[4] END AS v4,
           CASE WHEN f[5] IN ('\N', '') THEN NULL ELSE f[5] END AS v5,
           CASE WHEN f[6] IN ('\N', '') THEN NULL ELSE f[6] END AS v6
    FROM name_basics_split
),
name_basics_typed AS (
    SELECT *,
           v1 AS t1,
           v2 AS t2,
           CASE WHEN regexp_full_match(v3, '[+-]?[0-9]+') THEN TRY_CAST(v3 AS BIGINT) END AS t3,
           CASE WHEN regexp_full_match(v4, '[+-]?[0-9]+') THEN TRY_CAST(v4 AS BIGINT) END AS t4,
           v5 AS t5,
           v6 AS t6
    FROM name_basics_values
),
name_basics_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN length(v2) > 255 THEN 'too_long' END AS e2,
           CASE WHEN v3 IS NOT NULL AND t3 IS NULL THEN 'bad_value' END AS e3,
           CASE WHEN v4 IS NOT NULL AND t4 IS NULL THEN 'bad_value' END AS e4,
           CASE WHEN length(v5) > 255 THEN 'too_long' END AS e5,
           CASE WHEN length(v6) > 255 THEN 'too_long' END AS e6
    FROM name_basics_typed
),
name_basics_judged AS (
    SELECT *, 'name_basics' AS table_name,
           nf = 6 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AND e4 IS NULL AND e5 IS NULL AND e6 IS NULL AS loaded,
           CASE WHEN nf <> 6 THEN 'field_count' ELSE coalesce(e1, e2, e3, e4, e5, e6) END AS kind,
           CASE WHEN nf = 6 THEN CASE WHEN e1 IS NOT NULL THEN 'nconst' WHEN e2 IS NOT NULL THEN 'primaryName' WHEN e3 IS NOT NULL THEN 'birthYear' WHEN e4 IS NOT NULL THEN 'deathYear' WHEN e5 IS NOT NULL THEN 'primaryProfession' WHEN e6 IS NOT NULL THEN 'knownForTitles' END END AS "column",
           CASE WHEN nf = 6 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 WHEN e4 IS NOT NULL THEN 4 WHEN e5 IS NOT NULL THEN 5 WHEN e6 IS NOT NULL THEN 6 END END AS position
    FROM name_basics_faults
)
SELECT t1 AS nconst, t2 AS primaryName, t3 AS birthYear, t4 AS deathYear, t5 AS primaryProfession, t6 AS knownForTitles
FROM name_basics_judged
WHERE loaded
