-- Ratings of the titles of every director and writer.
WITH crew AS (
    SELECT DISTINCT tconst, role, trim(piece, ' ') AS nconst
    FROM (
        SELECT tconst, 'director' AS role, unnest(string_split(directors, ',')) AS piece FROM title_crew
        UNION ALL
        SELECT tconst, 'writer', unnest(string_split(writers, ',')) FROM title_crew
    )
    WHERE trim(piece, ' ') <> ''
)
SELECT c.nconst, c.role, any_value(n.primaryName) AS name, count(DISTINCT c.tconst) AS titles,
       count(r.rating) AS rating_count, round(avg(r.rating)::DECIMAL(20, 10), 2)::DOUBLE AS avg_rating
FROM crew c
JOIN title_ratings r ON r.tconst = c.tconst AND r.rating IS NOT NULL
LEFT JOIN name_basics n ON n.nconst = c.nconst
GROUP BY c.nconst, c.role
