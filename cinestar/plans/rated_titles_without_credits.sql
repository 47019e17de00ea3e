-- Rated titles that no credit row names.
SELECT tconst, CAST(count(*) AS BIGINT) AS rating_rows
FROM title_ratings
WHERE tconst NOT IN (SELECT tconst FROM title_principals WHERE tconst IS NOT NULL)
GROUP BY tconst
