-- Each mean on the 0.1 grid in 0..10 becomes n whole ratings with exactly that mean:
-- n is drawn among the counts 5..10 for which n * mean is whole; the first (S mod n) of the
-- n rows get S div n + 1, the rest S div n (S = n * mean); then each pair of rows (2j, 2j+1)
-- moves a drawn amount d, 0 <= d <= min(10 - a, b), from the second to the first.
-- Any other mean gives one row holding it.  Timestamps: year uniform in 2014..2024, then
-- month, day (February ending at 28) and time of day, all drawn from tconst and the row index.
WITH m AS (
    SELECT tconst, averageRating AS mean,
           CASE WHEN averageRating BETWEEN 0 AND 10
                 AND round(averageRating * 10) / 10 = averageRating
                THEN CAST(round(averageRating * 10) AS BIGINT) END AS t
    FROM rating_means
),
c AS (
    SELECT *, list_filter([5, 6, 7, 8, 9, 10], lambda k: (k * t) % 10 = 0) AS choices,
           ('0x' || substr(md5(concat_ws('|', '42', tconst, 'rating_count')), 1, 8))::BIGINT AS pick
    FROM m
),
sized AS (
    SELECT tconst, mean, t,
           CASE WHEN t IS NULL THEN 1 ELSE choices[1 + pick % len(choices)] END AS n
    FROM c
),
totals AS (
    SELECT *, CASE WHEN t IS NOT NULL THEN t * n // 10 END AS s FROM sized
),
expanded AS (
    SELECT tconst, mean, t, n, s, s // n AS q, s % n AS r, unnest(range(n)) AS i FROM totals
),
paired AS (
    SELECT *, i // 2 AS j,
           (i // 2) * 2 + 1 < n AS has_pair,
           s // n + CASE WHEN (i // 2) * 2 < s % n THEN 1 ELSE 0 END AS a,
           s // n + CASE WHEN (i // 2) * 2 + 1 < s % n THEN 1 ELSE 0 END AS b,
           ('0x' || substr(md5(concat_ws('|', '42', tconst || '|' || CAST(i // 2 AS VARCHAR), 'rating_pair')), 1, 8))::BIGINT AS pd,
           md5(concat_ws('|', '42', tconst || '|' || CAST(i AS VARCHAR), 'rating_date')) AS hd,
           md5(concat_ws('|', '42', tconst || '|' || CAST(i AS VARCHAR), 'rating_time')) AS ht
    FROM expanded
),
rated AS (
    SELECT *,
           CASE WHEN t IS NULL THEN mean
                WHEN NOT has_pair THEN CAST(q + CASE WHEN i < r THEN 1 ELSE 0 END AS DOUBLE)
                WHEN i % 2 = 0 THEN CAST(a + pd % (least(10 - a, b) + 1) AS DOUBLE)
                ELSE CAST(b - pd % (least(10 - a, b) + 1) AS DOUBLE) END AS rating,
           2014 + ('0x' || substr(hd, 17, 8))::BIGINT % 11 AS y,
           1 + ('0x' || substr(hd, 1, 8))::BIGINT % 12 AS mo,
           ('0x' || substr(hd, 9, 8))::BIGINT AS dd
    FROM paired
)
SELECT tconst, rating,
       make_timestamp(y, mo, 1 + dd % (CASE WHEN mo = 2 THEN 28 WHEN mo IN (4, 6, 9, 11) THEN 30 ELSE 31 END),
                      ('0x' || substr(ht, 1, 8))::BIGINT % 24, ('0x' || substr(ht, 9, 8))::BIGINT % 60,
                      ('0x' || substr(ht, 17, 8))::BIGINT % 60) AS timestamp
FROM rated
