-- Rows returned by each of the seven dashboards over the star.
SELECT 'avg_rating_by_release_year' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    )
    SELECT round(avg(rating), 2) AS avg_rating, CAST(startYear AS BIGINT) AS release_year
    FROM facts
    WHERE startYear <= 2024
    GROUP BY startYear
    ORDER BY avg_rating DESC NULLS LAST, release_year ASC NULLS LAST
)
UNION ALL
SELECT 'hourly_activity' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    per_minute AS (
        SELECT hour(timestamp) AS hour, minute(timestamp) AS minute, count(rating) AS n
        FROM facts GROUP BY 1, 2
    )
    SELECT CAST(hour AS BIGINT) AS hour, round(avg(n), 0) AS avg_ratings_per_minute
    FROM per_minute
    GROUP BY hour
    ORDER BY hour
)
UNION ALL
SELECT 'top_regional_series' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    )
    SELECT f.originalTitle AS title, round(avg(f.rating), 2) AS avg_rating
    FROM facts f
    JOIN title_akas a ON a.titleId = f.tconst
    WHERE f.titleType = 'tvSeries' AND a.region = 'SK' AND a.title = f.originalTitle
    GROUP BY f.originalTitle
    ORDER BY avg_rating DESC NULLS LAST, title ASC NULLS LAST
    LIMIT 50
)
UNION ALL
SELECT 'series_by_episode_count' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    )
    SELECT seriesTitle AS series_title, CAST(max(episodeNumber) AS BIGINT) AS episode_count,
           round(avg(rating), 2) AS avg_rating
    FROM facts
    WHERE titleType = 'tvEpisode' AND episodeNumber IS NOT NULL
    GROUP BY seriesTitle
    ORDER BY episode_count DESC NULLS LAST, avg_rating DESC NULLS LAST, series_title ASC NULLS LAST
    LIMIT 50
)
UNION ALL
SELECT 'most_prolific_actors' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'longest_movie' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    )
    SELECT originalTitle AS title, avg(runtimeMinutes) AS avg_runtime,
           CAST(max(runtimeMinutes) AS BIGINT) AS max_runtime
    FROM facts
    WHERE titleType = 'movie'
    GROUP BY originalTitle
    ORDER BY max_runtime DESC NULLS LAST, title ASC NULLS LAST
    LIMIT 1
)
UNION ALL
SELECT 'top_directors' AS dashboard, CAST(count(*) AS BIGINT) AS row_count FROM (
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
    SELECT k.primaryName AS director, round(avg(f.rating), 2) AS avg_rating,
           CAST(count(f.rating) AS BIGINT) AS vote_count
    FROM facts f
    JOIN known k ON k.tconst = f.tconst
    WHERE f.titleType = 'movie' AND k.primaryProfession LIKE '%director%'
    GROUP BY k.primaryName
    ORDER BY vote_count DESC NULLS LAST, avg_rating DESC NULLS LAST, director ASC NULLS LAST
    LIMIT 10
)
