-- Title dimension key and alias key for each alias of a dimension title.
WITH prepared AS (
    SELECT *,
           make_date(CAST(startYear AS BIGINT), sm, 1 + sd % (CASE WHEN sm = 2 THEN 28 WHEN sm IN (4, 6, 9, 11) THEN 30 ELSE 31 END)) AS startDate
    FROM (
        SELECT *,
               1 + ('0x' || substr(hs, 1, 8))::BIGINT % 12 AS sm,
               ('0x' || substr(hs, 9, 8))::BIGINT AS sd
        FROM (SELECT *, md5(concat_ws('|', '42', tconst, 'start_date')) AS hs
              FROM title_basics
              WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear))
    )
),
dim_rows AS (
    SELECT s.tconst, s.titleType, s.originalTitle, s.genres,
           CASE WHEN s.isAdult THEN '18+' ELSE 'PG' END AS rating,
           CASE WHEN e.tconst IS NOT NULL
                THEN 'S' || CAST(e.seasonNumber AS VARCHAR) || 'E' || CAST(e.episodeNumber AS VARCHAR) END AS episodeTitle,
           CASE WHEN e.tconst IS NOT NULL THEN par.originalTitle END AS seriesTitle,
           s.runtimeMinutes, s.startDate,
           CASE WHEN s.titleType = 'tvEpisode' THEN e.episodeNumber END AS episodeNumber,
           CASE WHEN s.titleType = 'tvEpisode' THEN e.seasonNumber END AS seasonNumber
    FROM prepared s
    LEFT JOIN title_episode e ON e.tconst = s.tconst
    LEFT JOIN prepared par ON par.tconst = e.parentTconst
    WHERE s.titleType IN ('movie', 'tvSeries') OR (s.titleType = 'tvEpisode' AND e.tconst IS NOT NULL)
),
dim AS (SELECT row_number() OVER (ORDER BY tconst) AS dim_title_id, * FROM dim_rows),
akas AS (
    SELECT row_number() OVER (ORDER BY titleId NULLS LAST, ordering NULLS LAST, title NULLS LAST,
                              region NULLS LAST, language NULLS LAST, types NULLS LAST) AS dim_akas_id, titleId
    FROM title_akas
)
SELECT CAST(dim.dim_title_id AS BIGINT) AS dim_title_id, CAST(akas.dim_akas_id AS BIGINT) AS dim_akas_id
FROM akas JOIN dim ON dim.tconst = akas.titleId
