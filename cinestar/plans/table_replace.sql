-- After two publishes the table holds the episodes exactly once.
SELECT tconst, parentTconst, CAST(seasonNumber AS BIGINT) AS seasonNumber, CAST(episodeNumber AS BIGINT) AS episodeNumber
FROM title_episode
