-- Every alias row keyed by (titleId, ordering, title, region, language, types), NULLs last.
SELECT CAST(row_number() OVER (ORDER BY titleId NULLS LAST, ordering NULLS LAST, title NULLS LAST,
                               region NULLS LAST, language NULLS LAST, types NULLS LAST) AS BIGINT) AS dim_akas_id,
       titleId, title, region, language, types
FROM title_akas
