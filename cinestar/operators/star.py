"""Star schema: calendar, title, alias and person dimensions, bridges, rating fact.

Inputs are staging-layout DataFrames: prepared titles (``startDate`` etc.),
episodes, aliases, people, credits and individual ratings.

Semantics kept on purpose:

- The fact has one row per *rating x credit*: the credit join is on the title
  alone, so a title with r ratings and p credits gives r * p identical facts
  and a title without credits gives none.  Counts and means over the fact are
  therefore weighted by credits.
- Staged files may repeat an id for different rows.  Nothing is deduplicated:
  every join takes all rows of an id, so one rating of a title with two title
  rows and two dimension rows gives four facts per credit.
- Keys follow their natural orders (``tconst``; ``nconst``; six alias
  columns; ``timestamp, tconst, rating``), ascending with NULLs last, and
  then the remaining columns, which keeps the numbering reproducible.

Plan shape: credits are reduced to one ``(tconst, p)`` row per title before
any join (partial aggregation absorbs hot titles), every join runs at rating
grain, and the fact is expanded p-fold only while it is numbered
(``keys.with_surrogate_key(weight=...)``).  The two calendar dimensions that
the fact looks up are bounded by the calendar (at most 86,401 times of day;
one row per day), and are broadcast only after their row count is checked.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.calendar import month_abbrev, seconds_of_day
from cinestar.operators.joins import lookup_join, spread_join
from cinestar.operators.keys import small_dense_key, stored, with_surrogate_key

# Columns of the prepared titles that the star is built from.
TITLE_COLUMNS = ["tconst", "titleType", "originalTitle", "genres", "isAdult", "runtimeMinutes", "startDate"]
DIM_TITLE_TYPES = ("movie", "tvSeries")
EPISODE_TYPE = "tvEpisode"
# Upper bound on rows of a calendar dimension that is broadcast to every task.
MAX_BROADCAST_DIM_ROWS = 4_000_000

STAR_TABLES = ["dim_postedDate", "dim_postedTime", "dim_titleStartDate", "dim_titles",
               "dim_akas", "bridge_title_akas", "dim_names", "bridge_title_names",
               "fact_ratings"]


def _parts(d: Column):
    return [
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
    ]


def dim_posted_date(ratings: DataFrame) -> DataFrame:
    """Distinct posting dates of all ratings, keyed 1..N in date order (NULL last)."""
    dates = ratings.select(F.to_date(F.col("timestamp")).alias("date")).distinct()
    keyed = small_dense_key(dates, ["date"], "dim_postedDate_id")
    d = F.col("date")
    return keyed.select("dim_postedDate_id", "date", *_parts(d), month_abbrev(d).alias("monthStr"))


def posted_time_lookup(ratings: DataFrame) -> DataFrame:
    """Time dimension with the hidden integer ``sod`` (seconds of day) join key."""
    ts = F.col("timestamp")
    times = ratings.select(seconds_of_day(ts).alias("sod")).distinct()
    keyed = small_dense_key(times, ["sod"], "dim_postedTime_id")
    sod = F.col("sod")
    hour = F.floor(sod / 3600).cast("long")
    minute = F.floor((sod % 3600) / 60).cast("long")
    second = (sod % 60).cast("long")
    return keyed.select(
        "dim_postedTime_id",
        F.when(sod.isNotNull(), F.format_string("%02d:%02d:%02d", hour, minute, second)).alias("time"),
        hour.alias("hour"),
        minute.alias("minute"),
        sod,
    )


def dim_posted_time(ratings: DataFrame) -> DataFrame:
    """Distinct whole-second times of day, keyed 1..N in time order (NULL last)."""
    return posted_time_lookup(ratings).drop("sod")


def dim_title_start_date(titles: DataFrame) -> DataFrame:
    """Distinct title start dates with decade and century labels.

    ``decade = (floor(year / 10) * 10) % 100`` and ``century = floor(year / 100) + 1``:
    1925 and 2024 both fall in the ``20s``; 1900 is in the ``20. century``.
    """
    dates = titles.select(F.col("startDate").alias("date")).distinct()
    keyed = small_dense_key(dates, ["date"], "dim_titleStartDate_id")
    d = F.col("date")
    year = F.year(d).cast("long")
    decade = (F.floor(year / 10) * 10 % 100).cast("long")
    century = (F.floor(year / 100) + 1).cast("long")
    return keyed.select(
        "dim_titleStartDate_id", "date", *_parts(d),
        decade.alias("decade"), century.alias("century"),
        month_abbrev(d).alias("monthStr"),
        F.concat(decade.cast("string"), F.lit("s")).alias("decadeStr"),
        F.concat(century.cast("string"), F.lit(". century")).alias("centuryStr"),
    )


def title_rows(titles: DataFrame, episodes: DataFrame, series_titles: bool = True) -> DataFrame:
    """Titles of the title dimension with their attributes, before keying.

    These are movies and series, plus episodes that have an episode row.
    ``series_titles`` is explained at ``described_titles``.
    """
    return described_titles(titles, episodes, series_titles).where("in_dimension").drop("in_dimension")


def described_titles(titles: DataFrame, episodes: DataFrame, series_titles: bool = True) -> DataFrame:
    """Every title with its attributes, and whether it is ``in_dimension``.

    Besides the dimension's columns it carries what the fact needs: ``runtimeMinutes``,
    ``startDate`` and, for episodes, ``seasonNumber``/``episodeNumber``.

    Series are looked up for the episodes alone, so titles without a parent
    take no part in that join.  ``series_titles=False`` leaves ``seriesTitle``
    null and saves the join; use it where title ids are unique.
    """
    t = titles.select(*TITLE_COLUMNS)
    e = episodes.select("tconst", "parentTconst", "seasonNumber", "episodeNumber",
                        F.lit(True).alias("_has_episode"))
    if series_titles:
        parents = titles.select(F.col("tconst").alias("parentTconst"),
                                F.col("originalTitle").alias("_parent_title"))
        e = lookup_join(e, parents, "parentTconst", "left")
    else:
        e = e.withColumn("_parent_title", F.lit(None).cast("string"))
    has_ep = F.col("_has_episode").isNotNull()
    is_episode_type = F.col("titleType") == EPISODE_TYPE
    return t.join(e, "tconst", "left").select(
        "tconst", "titleType", "originalTitle", "genres",
        F.when(F.col("isAdult"), F.lit("18+")).otherwise(F.lit("PG")).alias("rating"),
        F.when(has_ep, F.concat(F.lit("S"), F.col("seasonNumber").cast("string"),
                                F.lit("E"), F.col("episodeNumber").cast("string"))).alias("episodeTitle"),
        F.when(has_ep, F.col("_parent_title")).alias("seriesTitle"),
        "runtimeMinutes", "startDate",
        F.when(is_episode_type, F.col("seasonNumber")).cast("long").alias("seasonNumber"),
        F.when(is_episode_type, F.col("episodeNumber")).cast("long").alias("episodeNumber"),
        (F.col("titleType").isin(*DIM_TITLE_TYPES) | (is_episode_type & has_ep)).alias("in_dimension"),
    )


DIM_TITLE_COLUMNS = ["dim_title_id", "tconst", "titleType", "originalTitle", "genres",
                     "rating", "episodeTitle", "seriesTitle"]


def dim_titles(titles: DataFrame, episodes: DataFrame) -> DataFrame:
    """``title_rows`` keyed in tconst order."""
    rows = title_rows(titles, episodes).select(*DIM_TITLE_COLUMNS[1:])
    return with_surrogate_key(rows, ["tconst"], "dim_title_id").select(*DIM_TITLE_COLUMNS)


def dim_akas(akas: DataFrame) -> DataFrame:
    """Every alias row keyed by (titleId, ordering, title, region, language, types)."""
    order = ["titleId", "ordering", "title", "region", "language", "types"]
    return with_surrogate_key(akas.select(*order), order, "dim_akas_id").select(
        "dim_akas_id", *(c for c in order if c != "ordering"))


def bridge_title_akas(dim_titles_df: DataFrame, dim_akas_df: DataFrame) -> DataFrame:
    """(dim_title_id, dim_akas_id) for aliases of titles in the title dimension."""
    return dim_akas_df.select("dim_akas_id", F.col("titleId").alias("tconst")).join(
        dim_titles_df.select("tconst", "dim_title_id"), "tconst"
    ).select("dim_title_id", "dim_akas_id")


NAME_COLUMNS = ["dim_name_id", "nconst", "primaryName", "birthYear", "deathYear",
                "primaryProfession"]


def dim_names(names: DataFrame) -> DataFrame:
    """Every person row keyed in nconst order; birth and death years as text."""
    rows = names.select("nconst", "primaryName", F.col("birthYear").cast("string").alias("birthYear"),
                        F.col("deathYear").cast("string").alias("deathYear"), "primaryProfession")
    return with_surrogate_key(rows, ["nconst"], "dim_name_id").select(*NAME_COLUMNS)


def known_for_pieces(names: DataFrame, *extra: str) -> DataFrame:
    """(nconst, tconst) for every piece of comma-joined ``knownForTitles``.

    Pieces lose leading and trailing spaces only; empty pieces are dropped.
    ``extra`` person columns are carried along (they depend on nconst alone).
    """
    piece = F.explode(F.split(F.col("knownForTitles"), ",", -1)).alias("_piece")
    exploded = names.where(F.col("knownForTitles").isNotNull()).select("nconst", *extra, piece)
    tconst = F.expr("trim(BOTH ' ' FROM _piece)")
    return exploded.select("nconst", *extra, tconst.alias("tconst")).where(F.col("tconst") != "")


def known_for_pairs(names: DataFrame, *extra: str) -> DataFrame:
    """Distinct (nconst, tconst) pairs of ``known_for_pieces`` (a title listed twice counts once).

    The ``extra`` columns depend on the person alone, so a plain ``distinct``
    gives one row per pair; unlike a de-duplication on the pair, it lets a
    later filter on those columns (a profession) reach the scan.
    """
    return known_for_pieces(names, *extra).distinct()


def bridge_title_names(names: DataFrame, dim_names_df: DataFrame, dim_titles_df: DataFrame) -> DataFrame:
    """(dim_name_id, dim_title_id) for known-for titles found in the title dimension.

    The known-for lists of all rows of a person id are pooled; every person row of
    that id links to every title row of each listed id.
    """
    people = spread_join(known_for_pairs(names), dim_names_df.select("nconst", "dim_name_id"), "nconst",
                         left_heat=names, right_heat=names)
    return spread_join(people.drop("nconst"), dim_titles_df.select("tconst", "dim_title_id"), "tconst",
                       left_heat=known_for_pieces(names)).select("dim_name_id", "dim_title_id")


def credit_counts(principals: DataFrame) -> DataFrame:
    """(tconst, p): credit rows per title.  Map-side combine keeps hot titles cheap."""
    return principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("p"))


def fact_titles(titles: DataFrame, episodes: DataFrame, dim_titles_df: DataFrame, principals: DataFrame,
                start_dates: DataFrame) -> DataFrame:
    """What a title adds to each of its ratings, with the number ``p`` of facts per rating.

    Every title row with a runtime and a start date combines with every episode row,
    credit and title-dimension row of its id; equal combinations become one row with
    their number.  Where ids are unique, that is one row per title and ``p`` its credits.
    """
    start_lookup = checked_broadcast(
        start_dates.select(F.col("date").alias("startDate"), "dim_titleStartDate_id"),
        start_dates.count())
    is_episode = F.col("titleType") == EPISODE_TYPE
    combined = (titles.where(F.col("runtimeMinutes").isNotNull() & F.col("startDate").isNotNull())
                .select("tconst", "titleType", "runtimeMinutes", "startDate")
                .join(episodes.select("tconst", "seasonNumber", "episodeNumber"), "tconst", "left")
                .groupBy("tconst", "runtimeMinutes", "startDate",
                         F.when(is_episode, F.col("seasonNumber")).cast("long").alias("seasonNumber"),
                         F.when(is_episode, F.col("episodeNumber")).cast("long").alias("episodeNumber"))
                .agg(F.count(F.lit(1)).alias("_rows")))
    return (combined.join(credit_counts(principals), "tconst").withColumn("p", F.col("p") * F.col("_rows")).drop("_rows")
            .join(dim_titles_df.select("tconst", "dim_title_id"), "tconst")
            .join(start_lookup, "startDate"))


def checked_broadcast(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_DIM_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its known row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def fact_ratings(ratings: DataFrame, fact_title_rows: DataFrame, time_lookup: DataFrame,
                 date_dim: DataFrame) -> DataFrame:
    """The rating fact, one row per rating x credit, keyed by (timestamp, tconst, rating).

    ``fact_title_rows`` comes from ``fact_titles``; ``time_lookup`` from
    ``posted_time_lookup``; ``date_dim`` is ``dim_posted_date``.  Ratings
    without a timestamp have no date or time key and drop out.
    """
    ts = F.col("timestamp")
    rated = ratings.where(ts.isNotNull()).select("tconst", "rating", "timestamp")
    joined = lookup_join(rated, fact_title_rows, "tconst", heat=ratings)
    time_rows = time_lookup.select("sod", "dim_postedTime_id")
    date_rows = date_dim.select(F.col("date").alias("_date"), "dim_postedDate_id")
    with_time = joined.withColumn("sod", seconds_of_day(ts)).join(
        checked_broadcast(time_rows, 86_401), "sod")
    with_date = with_time.withColumn("_date", F.to_date(ts)).join(
        checked_broadcast(date_rows, date_dim.count()), "_date")
    rows = with_date.select(
        "timestamp", "tconst", "rating", F.col("runtimeMinutes").alias("titleRuntimeMinutes"),
        "episodeNumber", "seasonNumber", "dim_title_id", "dim_postedTime_id",
        "dim_postedDate_id", "dim_titleStartDate_id", "p",
    )
    columns = ["rating", "titleRuntimeMinutes", "episodeNumber", "seasonNumber", "dim_title_id",
               "dim_postedTime_id", "dim_postedDate_id", "dim_titleStartDate_id"]
    # A range sort reads its input twice, first to find the ranges; stored rows spare it the second join.
    keyed = with_surrogate_key(stored(rows), ["timestamp", "tconst", "rating"], "fact_rating_id", weight="p", keep=columns)
    return keyed.select("fact_rating_id", *columns)


@dataclass
class StagingTables:
    """The staging tables a star is built from (titles already prepared)."""

    titles: DataFrame
    akas: DataFrame
    episodes: DataFrame
    ratings: DataFrame
    principals: DataFrame
    names: DataFrame


class StarBuilder:
    """Builds star tables on demand, sharing keyed intermediate results.

    Each table is computed the first time it is asked for, so a job that
    needs only the fact does not key aliases or people.  Dimensions don't
    depend on each other; ``compute`` runs their jobs at the same time, as
    each alone would leave most of the cluster idle.
    """

    FACT_DIMENSIONS = ("dim_postedDate", "posted_time_lookup", "dim_titleStartDate", "dim_titles")

    def __init__(self, staging: StagingTables):
        self.staging = staging

    def compute(self, *names: str) -> None:
        """Compute these dimensions side by side."""
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(lambda name: getattr(self, name), names))

    @cached_property
    def dim_postedDate(self) -> DataFrame:
        return stored(dim_posted_date(self.staging.ratings))

    @cached_property
    def posted_time_lookup(self) -> DataFrame:
        return stored(posted_time_lookup(self.staging.ratings))

    @cached_property
    def dim_postedTime(self) -> DataFrame:
        return self.posted_time_lookup.drop("sod")

    @cached_property
    def dim_titleStartDate(self) -> DataFrame:
        return stored(dim_title_start_date(self.staging.titles))

    @cached_property
    def dim_titles(self) -> DataFrame:
        return dim_titles(self.staging.titles, self.staging.episodes)

    @cached_property
    def dim_akas(self) -> DataFrame:
        return dim_akas(self.staging.akas)

    @cached_property
    def bridge_title_akas(self) -> DataFrame:
        return bridge_title_akas(self.dim_titles, self.dim_akas)

    @cached_property
    def dim_names(self) -> DataFrame:
        return dim_names(self.staging.names)

    @cached_property
    def bridge_title_names(self) -> DataFrame:
        self.compute("dim_names", "dim_titles")
        return bridge_title_names(self.staging.names, self.dim_names, self.dim_titles)

    @cached_property
    def fact_titles(self) -> DataFrame:
        s = self.staging
        return stored(fact_titles(s.titles, s.episodes, self.dim_titles, s.principals, self.dim_titleStartDate))

    @cached_property
    def fact_ratings(self) -> DataFrame:
        self.compute(*self.FACT_DIMENSIONS)
        return fact_ratings(self.staging.ratings, self.fact_titles, self.posted_time_lookup, self.dim_postedDate)

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def compute_all(self) -> None:
        self.compute(*self.FACT_DIMENSIONS, "dim_akas", "dim_names")
        self.compute("fact_ratings", "bridge_title_names")

    def tables(self) -> dict[str, DataFrame]:
        self.compute_all()
        return {name: self.table(name) for name in STAR_TABLES}


def build_star(staging: StagingTables) -> dict[str, DataFrame]:
    """All nine star tables, sharing their keyed intermediate results."""
    return StarBuilder(staging).tables()
