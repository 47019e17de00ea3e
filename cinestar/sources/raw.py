"""Layouts of the raw tables a data folder holds (one Parquet table per raw file).

Reading with a declared schema skips schema inference and fails loudly if a
table drifts from its layout.
"""

from __future__ import annotations

# Raw table name -> Spark DDL schema, in file column order.
RAW_SCHEMAS: dict[str, str] = {
    "title_basics": "tconst string, titleType string, primaryTitle string, originalTitle string, "
                    "isAdult boolean, startYear bigint, endYear bigint, runtimeMinutes bigint, "
                    "genres string",
    "title_akas": "titleId string, ordering bigint, title string, region string, language string, "
                  "types string, attributes string, isOriginalTitle boolean",
    "title_crew": "tconst string, directors string, writers string",
    "title_episode": "tconst string, parentTconst string, seasonNumber bigint, episodeNumber bigint",
    "title_principals": "tconst string, ordering bigint, nconst string, category string, job string, "
                        "characters string",
    "title_ratings": "tconst string, rating double, timestamp timestamp_ntz",
    "rating_means": "tconst string, averageRating double, numVotes bigint",
    "name_basics": "nconst string, primaryName string, birthYear bigint, deathYear bigint, "
                   "primaryProfession string, knownForTitles string",
    "staged_lines": "file string, line_no bigint, line string",
    "raw_lines": "file string, line_no bigint, line string",
}
