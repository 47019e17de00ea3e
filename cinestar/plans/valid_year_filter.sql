-- Titles with a start year and no end year before it, unchanged.
SELECT * FROM title_basics
WHERE startYear IS NOT NULL AND (endYear IS NULL OR endYear >= startYear)
