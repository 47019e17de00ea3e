-- Prepared titles: year filter, imputed start and end dates, imputed last update.
WITH src AS (
    SELECT * FROM title_basics
    WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear)
),
w AS (
    SELECT *, least(lo0, hi0) AS lo, greatest(lo0, hi0) AS hi,
           md5(concat_ws('|', '42', tconst, 'last_update_date')) AS hd,
           md5(concat_ws('|', '42', tconst, 'last_update_time')) AS ht
    FROM (SELECT *, greatest(startYear, 2014) AS lo0, least(coalesce(endYear, 2024), 2024) AS hi0 FROM src)
),
parts AS (
    SELECT *, lo + ('0x' || substr(hd, 17, 8))::BIGINT % (hi - lo + 1) AS uy,
           1 + ('0x' || substr(hd, 1, 8))::BIGINT % 12 AS um,
           ('0x' || substr(hd, 9, 8))::BIGINT AS ud
    FROM w
),
stamped AS (
    SELECT *, make_timestamp(uy, um, 1 + ud % (CASE WHEN um = 2 THEN 28 WHEN um IN (4, 6, 9, 11) THEN 30 ELSE 31 END),
                             ('0x' || substr(ht, 1, 8))::BIGINT % 24, ('0x' || substr(ht, 9, 8))::BIGINT % 60,
                             ('0x' || substr(ht, 17, 8))::BIGINT % 60) AS last_update
    FROM parts
),
dates AS (
    SELECT *,
           1 + ('0x' || substr(hs, 1, 8))::BIGINT % 12 AS sm, ('0x' || substr(hs, 9, 8))::BIGINT AS sd,
           1 + ('0x' || substr(he, 1, 8))::BIGINT % 12 AS em, ('0x' || substr(he, 9, 8))::BIGINT AS ed
    FROM (SELECT *, md5(concat_ws('|', '42', tconst, 'start_date')) AS hs,
                 md5(concat_ws('|', '42', tconst, 'end_date')) AS he FROM stamped)
)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult,
       make_date(CAST(startYear AS BIGINT), sm, 1 + sd % (CASE WHEN sm = 2 THEN 28 WHEN sm IN (4, 6, 9, 11) THEN 30 ELSE 31 END)) AS startDate,
       CASE WHEN endYear IS NOT NULL THEN
           make_date(CAST(endYear AS BIGINT), em, 1 + ed % (CASE WHEN em = 2 THEN 28 WHEN em IN (4, 6, 9, 11) THEN 30 ELSE 31 END)) END AS endDate,
       CAST(runtimeMinutes AS BIGINT) AS runtimeMinutes, genres, last_update AS lastUpdate
FROM dates
