-- Fact rows and mean fact rating per release century and decade.
WITH staged AS (
    SELECT * FROM title_basics
    WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear)
),
titles AS (
    SELECT s.tconst, s.titleType, s.genres, s.startYear, s.runtimeMinutes
    FROM staged s
    LEFT JOIN title_episode e ON e.tconst = s.tconst
    WHERE s.titleType IN ('movie', 'tvSeries') OR (s.titleType = 'tvEpisode' AND e.tconst IS NOT NULL)
),
facts AS (
    SELECT r.tconst, r.rating, r.timestamp, t.genres, t.startYear
    FROM title_ratings r
    JOIN title_principals p ON p.tconst = r.tconst
    JOIN titles t ON t.tconst = r.tconst
    WHERE r.timestamp IS NOT NULL AND t.runtimeMinutes IS NOT NULL
),
labelled AS (
    SELECT CAST(floor(startYear / 100) + 1 AS BIGINT) AS century,
           CAST(floor(startYear / 10) * 10 % 100 AS BIGINT) AS decade, rating
    FROM facts
)
SELECT century, decade, CAST(decade AS VARCHAR) || 's' AS decadeStr,
       CAST(century AS VARCHAR) || '. century' AS centuryStr,
       CAST(count(*) AS BIGINT) AS fact_rows, round(avg(rating), 2) AS avg_rating
FROM labelled
GROUP BY century, decade
ORDER BY century ASC NULLS LAST, decade ASC NULLS LAST
