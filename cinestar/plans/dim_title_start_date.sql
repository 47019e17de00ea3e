-- Distinct imputed start dates of prepared titles with decade and century labels.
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
d AS (SELECT DISTINCT startDate AS date FROM prepared),
p AS (SELECT date, CAST(year(date) AS BIGINT) AS y FROM d)
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST) AS BIGINT) AS dim_titleStartDate_id,
       date,
       CAST(day(date) AS BIGINT) AS day, CAST(month(date) AS BIGINT) AS month, y AS year,
       CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(floor(y / 10) * 10 % 100 AS BIGINT) AS decade,
       CAST(floor(y / 100) + 1 AS BIGINT) AS century,
       strftime(date, '%b') AS monthStr,
       CAST(CAST(floor(y / 10) * 10 % 100 AS BIGINT) AS VARCHAR) || 's' AS decadeStr,
       CAST(CAST(floor(y / 100) + 1 AS BIGINT) AS VARCHAR) || '. century' AS centuryStr
FROM p
