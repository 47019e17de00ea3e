-- Imputed last update: year uniform in the clamped window, then month, day and time of day.
WITH src AS (SELECT * FROM title_basics WHERE startYear IS NOT NULL),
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
)
SELECT tconst, CAST(startYear AS BIGINT) AS start_year, CAST(endYear AS BIGINT) AS end_year, last_update
FROM stamped
