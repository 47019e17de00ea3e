-- Titles read and kept by the year filter; means read and means that fall back to one row.
SELECT 'titles' AS step, CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear)) AS BIGINT) AS rows_kept,
       CAST(0 AS BIGINT) AS fallbacks
FROM title_basics
UNION ALL
SELECT 'ratings', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE averageRating IS NULL OR averageRating < 0 OR averageRating > 10
                                   OR round(averageRating * 10) / 10 <> averageRating) AS BIGINT)
FROM rating_means
