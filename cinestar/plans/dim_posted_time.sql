-- Distinct whole-second times of day of all ratings, keyed in time order (NULL last).
WITH t AS (SELECT DISTINCT strftime(timestamp, '%H:%M:%S') AS time FROM title_ratings)
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS LAST) AS BIGINT) AS dim_postedTime_id,
       time,
       CAST(substr(time, 1, 2) AS BIGINT) AS hour,
       CAST(substr(time, 4, 2) AS BIGINT) AS minute
FROM t
