-- Rows, distinct keys, repeated keys and NULL keys of each declared primary key.
WITH k AS (
    SELECT 'title_basics' AS table_name, 'tconst' AS key_column, tconst AS v FROM title_basics
    UNION ALL SELECT 'title_akas', 'titleId', titleId FROM title_akas
    UNION ALL SELECT 'title_crew', 'tconst', tconst FROM title_crew
    UNION ALL SELECT 'title_episode', 'tconst', tconst FROM title_episode
    UNION ALL SELECT 'title_principals', 'tconst', tconst FROM title_principals
    UNION ALL SELECT 'name_basics', 'nconst', nconst FROM name_basics
),
per AS (SELECT table_name, key_column, v, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_column, CAST(sum(n) AS BIGINT) AS rows, CAST(count(v) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_keys
FROM per GROUP BY table_name, key_column
