-- Accepted lines of the staged title.episode files, typed by the staging layout.
-- Load rules: header line skipped by position, split on every tab, field count checked,
-- \N or empty is NULL, text limits in characters, strict booleans, integers, decimals, dates, timestamps.
WITH title_episode_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.episode') AND line_no <> 1
),
title_episode_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3,
           CASE WHEN f[4] IN ('\N', '') THEN NULL ELSE f[4] END AS v4
    FROM title_episode_split
),
title_episode_typed AS (
    SELECT *,
           v1 AS t1,
           v2 AS t2,
           CASE WHEN regexp_full_match(v3, '[+-]?[0-9]+') THEN TRY_CAST(v3 AS BIGINT) END AS t3,
           CASE WHEN regexp_full_match(v4, '[+-]?[0-9]+') THEN TRY_CAST(v4 AS BIGINT) END AS t4
    FROM title_episode_values
),
title_episode_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN length(v2) > 15 THEN 'too_long' END AS e2,
           CASE WHEN v3 IS NOT NULL AND t3 IS NULL THEN 'bad_value' END AS e3,
           CASE WHEN v4 IS NOT NULL AND t4 IS NULL THEN 'bad_value' END AS e4
    FROM title_episode_typed
),
title_episode_judged AS (
    SELECT *, 'title_episode' AS table_name,
           nf = 4 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AND e4 IS NULL AS loaded,
           CASE WHEN nf <> 4 THEN 'field_count' ELSE coalesce(e1, e2, e3, e4) END AS kind,
           CASE WHEN nf = 4 THEN CASE WHEN e1 IS NOT NULL THEN 'tconst' WHEN e2 IS NOT NULL THEN 'parentTconst' WHEN e3 IS NOT NULL THEN 'seasonNumber' WHEN e4 IS NOT NULL THEN 'episodeNumber' END END AS "column",
           CASE WHEN nf = 4 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 WHEN e4 IS NOT NULL THEN 4 END END AS position
    FROM title_episode_faults
)
SELECT t1 AS tconst, t2 AS parentTconst, t3 AS seasonNumber, t4 AS episodeNumber
FROM title_episode_judged
WHERE loaded
