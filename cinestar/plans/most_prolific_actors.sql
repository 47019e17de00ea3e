-- Actors and actresses (whole profession) by fact rows over their known-for movies.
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
facts AS (
    SELECT r.tconst, r.rating, r.timestamp, t.titleType, t.originalTitle, t.startYear,
           t.runtimeMinutes, t.episodeNumber, t.seriesTitle
    FROM title_ratings r
    JOIN title_principals p ON p.tconst = r.tconst
    JOIN titles t ON t.tconst = r.tconst
    WHERE r.timestamp IS NOT NULL AND t.runtimeMinutes IS NOT NULL
),
known AS (
    SELECT DISTINCT n.nconst, n.primaryName, n.primaryProfession, trim(k.piece, ' ') AS tconst
    FROM name_basics n, unnest(string_split(n.knownForTitles, ',')) AS k(piece)
    WHERE n.knownForTitles IS NOT NULL
)
SELECT k.nconst, k.primaryName AS name, round(avg(f.rating), 2) AS avg_rating,
       CAST(count(*) AS BIGINT) AS title_count
FROM facts f
JOIN known k ON k.tconst = f.tconst
WHERE f.titleType = 'movie' AND k.primaryProfession IN ('actor', 'actress')
GROUP BY k.nconst, k.primaryName
ORDER BY title_count DESC, k.nconst ASC
LIMIT 10
