-- Fact rows and mean fact rating per genre; a title counts once per genre it lists.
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
per_genre AS (
    SELECT g.genre, f.rating FROM facts f, unnest(string_split(f.genres, ',')) AS g(genre)
    WHERE f.genres IS NOT NULL
)
SELECT genre, CAST(count(*) AS BIGINT) AS fact_rows, round(avg(rating), 2) AS avg_rating
FROM per_genre
GROUP BY genre
ORDER BY fact_rows DESC NULLS LAST, genre ASC NULLS LAST
