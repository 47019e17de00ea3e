WITH directors AS (
  SELECT tconst, trim(piece, ' ') AS nconst, min(place) AS place
  FROM (SELECT tconst, unnest(string_split(directors, ',')) AS piece,
               generate_subscripts(string_split(directors, ','), 1) AS place
        FROM title_crew)
  WHERE trim(piece, ' ') <> ''
  GROUP BY ALL
),
actors AS (
  SELECT tconst, nconst, min(ordering) AS place
  FROM title_principals
  WHERE category IN ('actor', 'actress') AND nconst IS NOT NULL
  GROUP BY ALL
),
director_lists AS (
  SELECT tconst, list(struct_pack(nconst := nconst, name := primaryName) ORDER BY place) AS people
  FROM directors LEFT JOIN name_basics USING (nconst)
  GROUP BY tconst
),
actor_lists AS (
  SELECT tconst, list(struct_pack(nconst := nconst, name := primaryName) ORDER BY place NULLS LAST, nconst) AS people
  FROM actors LEFT JOIN name_basics USING (nconst)
  GROUP BY tconst
),
genres AS (
  SELECT tconst, list(piece ORDER BY place) AS genres
  FROM (SELECT tconst, trim(piece, ' ') AS piece, min(place) AS place
        FROM (SELECT tconst, unnest(string_split(genres, ',')) AS piece,
                     generate_subscripts(string_split(genres, ','), 1) AS place
              FROM title_basics)
        WHERE trim(piece, ' ') <> ''
        GROUP BY ALL)
  GROUP BY tconst
),
regions AS (
  SELECT titleId AS tconst, list(DISTINCT region ORDER BY region) AS regions
  FROM title_akas WHERE region IS NOT NULL
  GROUP BY titleId
),
episode_counts AS (
  SELECT parentTconst AS tconst, count(*) AS episodes FROM title_episode GROUP BY parentTconst
)
SELECT t.tconst, t.primaryTitle AS title, coalesce(g.genres, []) AS genres, coalesce(d.people, []) AS directors,
       coalesce(a.people, []) AS actors, coalesce(r.regions, []) AS regions, m.averageRating AS average_rating,
       m.numVotes AS votes, s.primaryTitle AS series_title, coalesce(c.episodes, 0) AS episodes
FROM title_basics t
LEFT JOIN genres g USING (tconst)
LEFT JOIN director_lists d USING (tconst)
LEFT JOIN actor_lists a USING (tconst)
LEFT JOIN regions r USING (tconst)
LEFT JOIN rating_means m USING (tconst)
LEFT JOIN title_episode e USING (tconst)
LEFT JOIN title_basics s ON s.tconst = e.parentTconst
LEFT JOIN episode_counts c ON c.tconst = t.tconst
