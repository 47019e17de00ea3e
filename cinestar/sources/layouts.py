"""Fixed layouts of the seven staging tables.

Staged files bind their fields by position; header names are ignored.  Text
fields have a character limit (``None``: unlimited); a longer value rejects
the line.  Declared keys are documented here only: nothing enforces them,
and repeated keys are loaded as they come.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT, BOOLEAN, BIGINT, DOUBLE, DATE, TIMESTAMP = "text", "boolean", "bigint", "double", "date", "timestamp"

SPARK_TYPES = {TEXT: "string", BOOLEAN: "boolean", BIGINT: "bigint", DOUBLE: "double",
               DATE: "date", TIMESTAMP: "timestamp_ntz"}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    limit: int | None = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


def _t(name: str, limit: int | None = None) -> Field:
    return Field(name, TEXT, limit)


# Staging layouts in file order (column name, type, character limit).
LAYOUTS: dict[str, list[Field]] = {
    "title_basics": [
        _t("tconst", 15), _t("titleType", 40), _t("primaryTitle", 255), _t("originalTitle", 255),
        Field("isAdult", BOOLEAN), Field("startDate", DATE), Field("endDate", DATE),
        Field("runtimeMinutes", BIGINT), _t("genres", 255), Field("lastUpdate", TIMESTAMP),
    ],
    "title_akas": [
        _t("titleId", 15), Field("ordering", BIGINT), _t("title", 255), _t("region", 100),
        _t("language", 100), _t("types", 255), _t("attributes", 255),
        Field("isOriginalTitle", BOOLEAN),
    ],
    "title_crew": [_t("tconst", 15), _t("directors"), _t("writers")],
    "title_episode": [
        _t("tconst", 15), _t("parentTconst", 15), Field("seasonNumber", BIGINT),
        Field("episodeNumber", BIGINT),
    ],
    "title_ratings": [_t("tconst", 15), Field("rating", DOUBLE), Field("timestamp", TIMESTAMP)],
    "name_basics": [
        _t("nconst", 15), _t("primaryName", 255), Field("birthYear", BIGINT),
        Field("deathYear", BIGINT), _t("primaryProfession", 255), _t("knownForTitles", 255),
    ],
    "title_principals": [
        _t("tconst", 15), Field("ordering", BIGINT), _t("nconst", 15), _t("category", 40),
        _t("job", 255), _t("characters", 255),
    ],
}

# Staged file name prefix -> staging table it loads into.
FILE_KINDS: dict[str, str] = {
    "title.basics": "title_basics",
    "title.akas": "title_akas",
    "title.crew": "title_crew",
    "title.episode": "title_episode",
    "title.principals": "title_principals",
    "title.ratings": "title_ratings",
    "name.basics": "name_basics",
}

STAGING_TABLES = list(FILE_KINDS.values())


def file_prefix(table: str) -> str:
    for prefix, name in FILE_KINDS.items():
        if name == table:
            return prefix
    raise KeyError(f"unknown staging table {table!r}")


#: Layouts of the files as downloaded.  Titles have years instead of dates and no last update, and
#: ratings have one mean per title; the other files are staged as they come.
DOWNLOAD_LAYOUTS: dict[str, list[Field]] = LAYOUTS | {
    "title_basics": [
        *LAYOUTS["title_basics"][:5], Field("startYear", BIGINT), Field("endYear", BIGINT),
        Field("runtimeMinutes", BIGINT), _t("genres", 255),
    ],
    "title_ratings": [_t("tconst", 15), Field("averageRating", DOUBLE), _t("numVotes")],
}
