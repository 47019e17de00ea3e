-- Lines of the written rating file: one header, then tconst, rating, timestamp per row.
SELECT 'tconst' || chr(9) || 'rating' || chr(9) || 'timestamp' AS line, true AS is_header
UNION ALL
SELECT coalesce(tconst, '\N') || chr(9) || coalesce(CAST(rating AS VARCHAR), '\N') || chr(9)
       || coalesce(strftime(timestamp, '%Y-%m-%dT%H:%M:%S'), '\N'), false
FROM title_ratings
