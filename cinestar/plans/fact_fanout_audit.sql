-- Per title with facts: timestamped ratings, credits and their product.
WITH staged AS (
    SELECT * FROM title_basics
    WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear)
),
titles AS (
    SELECT s.tconst, s.titleType, s.originalTitle, s.startYear, s.runtimeMinutes,
           CASE WHEN s.titleType = 'tvEpisode' THEN e.episodeNumber END AS episodeNumber,
           CASE WHEN e.tconst IS NOT NULL THEN par.originalTitle END AS seriesTitle
    FROM staged s
    LEFT JOIN title_episode e ON e.tconst = s.tconst
    LEFT JOIN staged par ON par.tconst = e.parentTconst
    WHERE s.titleType IN ('movie', 'tvSeries') OR (s.titleType = 'tvEpisode' AND e.tconst IS NOT NULL)
),
r AS (SELECT tconst, count(*) AS n FROM title_ratings WHERE timestamp IS NOT NULL GROUP BY tconst),
p AS (SELECT tconst, count(*) AS n FROM title_principals GROUP BY tconst)
SELECT t.tconst, CAST(r.n AS BIGINT) AS rating_rows, CAST(p.n AS BIGINT) AS credit_rows,
       CAST(r.n * p.n AS BIGINT) AS fact_rows
FROM titles t JOIN r ON r.tconst = t.tconst JOIN p ON p.tconst = t.tconst
WHERE t.runtimeMinutes IS NOT NULL
