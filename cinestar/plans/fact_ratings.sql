-- Rating x credit facts of dimension titles with a runtime, keyed by (timestamp, tconst, rating).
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
date_dim AS (
    SELECT date, row_number() OVER (ORDER BY date NULLS LAST) AS id
    FROM (SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM title_ratings)
),
time_dim AS (
    SELECT time, row_number() OVER (ORDER BY time NULLS LAST) AS id
    FROM (SELECT DISTINCT strftime(timestamp, '%H:%M:%S') AS time FROM title_ratings)
),
start_dim AS (
    SELECT date, row_number() OVER (ORDER BY date NULLS LAST) AS id
    FROM (SELECT DISTINCT startDate AS date FROM prepared)
),
facts AS (
    SELECT r.timestamp, r.tconst, r.rating, dim.runtimeMinutes, dim.episodeNumber, dim.seasonNumber,
           dim.dim_title_id, tm.id AS time_id, dd.id AS date_id, sd.id AS start_id
    FROM title_ratings r
    JOIN title_principals p ON p.tconst = r.tconst
    JOIN dim ON dim.tconst = r.tconst
    JOIN time_dim tm ON tm.time = strftime(r.timestamp, '%H:%M:%S')
    JOIN date_dim dd ON dd.date = CAST(r.timestamp AS DATE)
    JOIN start_dim sd ON sd.date = dim.startDate
    WHERE dim.runtimeMinutes IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY timestamp NULLS LAST, tconst NULLS LAST, rating NULLS LAST) AS BIGINT) AS fact_rating_id,
       rating, CAST(runtimeMinutes AS BIGINT) AS titleRuntimeMinutes,
       CAST(episodeNumber AS BIGINT) AS episodeNumber, CAST(seasonNumber AS BIGINT) AS seasonNumber,
       CAST(dim_title_id AS BIGINT) AS dim_title_id, CAST(time_id AS BIGINT) AS dim_postedTime_id,
       CAST(date_id AS BIGINT) AS dim_postedDate_id, CAST(start_id AS BIGINT) AS dim_titleStartDate_id
FROM facts
