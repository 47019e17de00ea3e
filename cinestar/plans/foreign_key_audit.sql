-- NULL and orphaned values of each declared reference.
WITH refs AS (
    SELECT 'title_akas' AS child_table, 'titleId' AS child_column, 'title_basics' AS parent_table, 'tconst' AS parent_column,
           titleId AS v, (SELECT count(*) FROM title_basics b WHERE b.tconst = a.titleId) > 0 AS found FROM title_akas a
    UNION ALL SELECT 'title_crew', 'tconst', 'title_basics', 'tconst', c.tconst,
           c.tconst IN (SELECT tconst FROM title_basics) FROM title_crew c
    UNION ALL SELECT 'title_episode', 'tconst', 'title_basics', 'tconst', e.tconst,
           e.tconst IN (SELECT tconst FROM title_basics) FROM title_episode e
    UNION ALL SELECT 'title_episode', 'parentTconst', 'title_basics', 'tconst', e.parentTconst,
           e.parentTconst IN (SELECT tconst FROM title_basics) FROM title_episode e
    UNION ALL SELECT 'title_ratings', 'tconst', 'title_basics', 'tconst', r.tconst,
           r.tconst IN (SELECT tconst FROM title_basics) FROM title_ratings r
    UNION ALL SELECT 'title_principals', 'nconst', 'name_basics', 'nconst', p.nconst,
           p.nconst IN (SELECT nconst FROM name_basics) FROM title_principals p
)
SELECT child_table, child_column, parent_table, parent_column,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT found) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT found) AS BIGINT) AS orphan_keys
FROM refs
GROUP BY child_table, child_column, parent_table, parent_column
