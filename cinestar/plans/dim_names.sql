-- Every person keyed in nconst order; years as text.
SELECT CAST(row_number() OVER (ORDER BY nconst) AS BIGINT) AS dim_name_id, nconst, primaryName,
       CAST(birthYear AS VARCHAR) AS birthYear, CAST(deathYear AS VARCHAR) AS deathYear,
       primaryProfession
FROM name_basics
