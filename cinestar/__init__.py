"""cinestar: film and television ratings analytics on Spark.

The library loads staged tab-separated catalogue files with row-level
validation, prepares raw titles and mean ratings (repeatable date and rating
imputation), builds a star schema (calendar, title, alias and person
dimensions, two bridges and a rating fact) and answers dashboard questions
over it.  Every step is a DataFrame transformation; the modules are:

- ``sources``    reading and writing staged files, typed loads, catalog tables
- ``functions``  column expressions: hash draws, imputed dates and times
- ``operators``  table-level transforms: preparation, keys, star, dashboards
- ``plans``      runnable jobs that read a folder of tables and return results
- ``streaming``  Structured Streaming variants of the rating load and a dashboard
"""

__version__ = "0.1.0"
