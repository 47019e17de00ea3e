-- Facts (one per rating and credit of a title) per region in which the title has an alias.
WITH facts AS (
    SELECT r.tconst, r.rating
    FROM title_ratings r
    JOIN title_principals p ON p.tconst = r.tconst
    JOIN title_basics t ON t.tconst = r.tconst
    WHERE t.startYear IS NOT NULL AND (t.endYear IS NULL OR t.endYear >= t.startYear)
      AND t.runtimeMinutes IS NOT NULL AND r.timestamp IS NOT NULL
      AND (t.titleType IN ('movie', 'tvSeries')
           OR (t.titleType = 'tvEpisode' AND t.tconst IN (SELECT tconst FROM title_episode)))
),
places AS (SELECT DISTINCT titleId AS tconst, region FROM title_akas WHERE region IS NOT NULL)
SELECT region, count(DISTINCT f.tconst) AS titles, count(f.rating) AS rating_count,
       round(avg(f.rating)::DECIMAL(20, 10), 2)::DOUBLE AS avg_rating
FROM places JOIN facts f USING (tconst)
GROUP BY region
