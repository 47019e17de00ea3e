-- Imputed start date: month uniform from the first hash slot, day uniform in that month from the second.
WITH h AS (
    SELECT tconst, startYear, md5(concat_ws('|', '42', tconst, 'start_date')) AS hs
    FROM title_basics WHERE startYear IS NOT NULL
),
m AS (
    SELECT tconst, startYear, 1 + ('0x' || substr(hs, 1, 8))::BIGINT % 12 AS sm,
           ('0x' || substr(hs, 9, 8))::BIGINT AS sd
    FROM h
)
SELECT tconst, CAST(startYear AS BIGINT) AS start_year,
       make_date(CAST(startYear AS BIGINT), sm, 1 + sd % (CASE WHEN sm = 2 THEN 28 WHEN sm IN (4, 6, 9, 11) THEN 30 ELSE 31 END)) AS start_date
FROM m
