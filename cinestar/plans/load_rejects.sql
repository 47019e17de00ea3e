-- Rejected staged lines with the first failing field.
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
),
title_akas_split AS (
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
),
title_crew_split AS (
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
),
title_episode_split AS (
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
),
title_principals_split AS (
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
),
title_ratings_split AS (
    SELECT file, line_no, line, string_split(line, chr(9)) AS f
    FROM staged_lines
    WHERE starts_with(file, 'title.ratings') AND line_no <> 1
),
title_ratings_values AS (
    SELECT *, len(f) AS nf,
           CASE WHEN f[1] IN ('\N', '') THEN NULL ELSE f[1] END AS v1,
           CASE WHEN f[2] IN ('\N', '') THEN NULL ELSE f[2] END AS v2,
           CASE WHEN f[3] IN ('\N', '') THEN NULL ELSE f[3] END AS v3
    FROM title_ratings_split
),
title_ratings_typed AS (
    SELECT *,
           v1 AS t1,
           CASE WHEN regexp_full_match(v2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(v2 AS DOUBLE) END AS t2,
           CASE WHEN regexp_full_match(v3, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(v3, 12, 2) < '24' THEN TRY_CAST(replace(v3, 'T', ' ') AS TIMESTAMP) END AS t3
    FROM title_ratings_values
),
title_ratings_faults AS (
    SELECT *,
           CASE WHEN length(v1) > 15 THEN 'too_long' END AS e1,
           CASE WHEN v2 IS NOT NULL AND t2 IS NULL THEN 'bad_value' END AS e2,
           CASE WHEN v3 IS NOT NULL AND t3 IS NULL THEN 'bad_value' END AS e3
    FROM title_ratings_typed
),
title_ratings_judged AS (
    SELECT *, 'title_ratings' AS table_name,
           nf = 3 AND e1 IS NULL AND e2 IS NULL AND e3 IS NULL AS loaded,
           CASE WHEN nf <> 3 THEN 'field_count' ELSE coalesce(e1, e2, e3) END AS kind,
           CASE WHEN nf = 3 THEN CASE WHEN e1 IS NOT NULL THEN 'tconst' WHEN e2 IS NOT NULL THEN 'rating' WHEN e3 IS NOT NULL THEN 'timestamp' END END AS "column",
           CASE WHEN nf = 3 THEN CASE WHEN e1 IS NOT NULL THEN 1 WHEN e2 IS NOT NULL THEN 2 WHEN e3 IS NOT NULL THEN 3 END END AS position
    FROM title_ratings_faults
),
name_basics_split AS (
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
),
all_judged AS (
    SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_basics_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_akas_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_crew_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_episode_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_principals_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM title_ratings_judged
    UNION ALL SELECT file, line_no, line, table_name, loaded, kind, "column", position FROM name_basics_judged
)
SELECT file, CAST(line_no AS BIGINT) AS line_no, line, kind, "column", CAST(position AS BIGINT) AS position
FROM all_judged WHERE NOT loaded
