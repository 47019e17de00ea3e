-- Every rating row numbered 1..N by (timestamp, tconst, rating), NULLs last.
SELECT CAST(row_number() OVER (ORDER BY timestamp NULLS LAST, tconst NULLS LAST, rating NULLS LAST) AS BIGINT) AS surrogate_key,
       tconst, rating, timestamp
FROM title_ratings
