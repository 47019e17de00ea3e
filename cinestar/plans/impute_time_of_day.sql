-- Imputed time of day from three hash slots: hour, minute, second.
WITH h AS (SELECT tconst, md5(concat_ws('|', '42', tconst, 'time_of_day')) AS ht FROM rating_means)
SELECT tconst,
       lpad(CAST(('0x' || substr(ht, 1, 8))::BIGINT % 24 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(('0x' || substr(ht, 9, 8))::BIGINT % 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(('0x' || substr(ht, 17, 8))::BIGINT % 60 AS VARCHAR), 2, '0') AS time_of_day
FROM h
