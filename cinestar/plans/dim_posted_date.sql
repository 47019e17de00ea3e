-- Distinct posting dates of all ratings, keyed in date order (a NULL date last).
WITH d AS (SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM title_ratings)
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST) AS BIGINT) AS dim_postedDate_id,
       date,
       CAST(day(date) AS BIGINT) AS day, CAST(month(date) AS BIGINT) AS month,
       CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       strftime(date, '%b') AS monthStr
FROM d
