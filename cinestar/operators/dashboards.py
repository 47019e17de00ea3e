"""The seven dashboard queries over the rating fact.

The fact repeats each rating once per credit of its title, so every dashboard
is an aggregate of credit-weighted ratings.  Rather than scanning the
expanded fact, the dashboards read *title facts*: one row per title that has
facts, with

- ``fact_rows``  number of fact rows (rating rows x credits),
- ``rated``      fact rows with a non-NULL rating,
- ``rating_sum`` sum of the fact ratings,

plus the title attributes the dashboards group on.  Means are
``sum(rating_sum) / sum(rated)``, counts are sums of ``fact_rows`` or
``rated``; with whole-number ratings these sums are exact, so the results
equal those of the row-by-row fact.  The hourly dashboard reads *minute
facts* (hour, minute, fact_rows, rated) instead.

``title_facts_from_staging`` builds title facts straight from the staging
tables: ratings are pre-aggregated per title before any join (partial
aggregation absorbs a title holding a large share of all ratings), then
multiplied by the title's credit count.  ``inputs_from_star`` builds the same
frames from published star tables, from sums of the fact that are stored for all
dashboards.  Titles are known by ``title_key``: their id in
staging tables, their surrogate key in a star.

Ties in every ranking are broken by the group key ascending, NULLs last.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.calendar import seconds_of_day
from cinestar.operators.joins import lookup_join
from cinestar.operators.keys import stored
from cinestar.operators.star import credit_counts, known_for_pairs, known_for_pieces, title_rows

MOVIE, SERIES = "movie", "tvSeries"


@dataclass
class DashboardInputs:
    """Everything the dashboards read, at title (or minute) grain.

    title_facts:  title_key, titleType, originalTitle, seriesTitle, genres, runtimeMinutes,
                  episodeNumber, release_year, fact_rows, rated, rating_sum
    minute_facts: hour, minute, fact_rows, rated
    quarter_facts: year, quarter (of the posting date), fact_rows, rated, rating_sum
    people:       nconst, primaryName, primaryProfession, title_key (known-for pairs)
    aliases:      title_key, title, region (one row per alias row)
    people_heat:  a cheap frame with the key distribution of ``people.title_key``,
                  used to find hot titles before joining people to titles
    """

    title_facts: DataFrame
    minute_facts: DataFrame
    people: DataFrame
    aliases: DataFrame
    people_heat: DataFrame | None = None
    quarter_facts: DataFrame | None = None


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def _round2(c: Column) -> Column:
    return F.round(c, 2)


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def _fact_title_attributes(titles: DataFrame, episodes: DataFrame,
                           principals: DataFrame, series_titles: bool) -> DataFrame:
    rows = title_rows(titles, episodes, series_titles).where(
        F.col("runtimeMinutes").isNotNull() & F.col("startDate").isNotNull())
    return rows.select(
        "tconst", "titleType", "originalTitle", "seriesTitle", "genres", "runtimeMinutes",
        "episodeNumber", F.year("startDate").cast("long").alias("release_year"),
    ).join(credit_counts(principals), "tconst")


def title_facts_from_staging(titles: DataFrame, episodes: DataFrame, ratings: DataFrame,
                             principals: DataFrame,
                             series_titles: bool = True,
                             minutes: bool = True) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """(title_facts, minute_facts, quarter_facts) from staging tables, without expanding the fact."""
    ts = F.col("timestamp")
    stamped = ratings.where(ts.isNotNull())
    attrs = _fact_title_attributes(titles, episodes, principals, series_titles)

    per_title = stamped.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"),
    )
    p = F.col("p")
    title_facts = attrs.join(per_title, "tconst").select(
        F.col("tconst").alias("title_key"), "titleType", "originalTitle", "seriesTitle", "genres", "runtimeMinutes",
        "episodeNumber", "release_year",
        (F.col("_rows") * p).alias("fact_rows"),
        (F.col("_rated") * p).alias("rated"),
        (F.col("_sum") * p).alias("rating_sum"),
    )

    # Titles and minutes together are nearly unique, so ratings meet their title before they are counted.
    sod = seconds_of_day(ts)
    timed = stamped.select(
        "tconst",
        F.floor(sod / 3600).cast("long").alias("hour"),
        F.floor((sod % 3600) / 60).cast("long").alias("minute"),
        F.col("rating").isNotNull().cast("long").alias("_rated"),
    )
    minute_facts = (
        lookup_join(timed, attrs.select("tconst", "p"), "tconst", heat=ratings)
        .groupBy("hour", "minute")
        .agg(F.sum(p).alias("fact_rows"), F.sum(F.col("_rated") * p).alias("rated"))
    ) if minutes else None

    per_quarter = stamped.groupBy(
        "tconst", F.year(ts).cast("long").alias("year"), F.quarter(ts).cast("long").alias("quarter"),
    ).agg(F.count(F.lit(1)).alias("_rows"), F.count("rating").alias("_rated"),
          F.sum("rating").alias("_sum"))
    quarter_facts = (
        per_quarter.join(attrs.select("tconst", "p"), "tconst")
        .groupBy("year", "quarter")
        .agg(F.sum(F.col("_rows") * p).alias("fact_rows"),
             F.sum(F.col("_rated") * p).alias("rated"),
             F.sum(F.col("_sum") * p).alias("rating_sum"))
    )
    return title_facts, minute_facts, quarter_facts


def inputs_from_staging(titles: DataFrame, episodes: DataFrame, ratings: DataFrame,
                        principals: DataFrame, names: DataFrame | None = None,
                        akas: DataFrame | None = None, series_titles: bool = True,
                        minutes: bool = True) -> DashboardInputs:
    """Dashboard inputs computed directly from (prepared) staging tables.

    ``series_titles=False`` skips looking up each episode's series, and
    ``minutes=False`` leaves out the facts per minute of the day.
    """
    title_facts, minute_facts, quarter_facts = title_facts_from_staging(
        titles, episodes, ratings, principals, series_titles, minutes)
    people = heat = None
    if names is not None:
        people = known_for_pairs(names, "primaryName", "primaryProfession").withColumnRenamed("tconst", "title_key")
        heat = known_for_pieces(names).withColumnRenamed("tconst", "title_key")
    aliases = (akas.select(F.col("titleId").alias("title_key"), "title", "region")
               if akas is not None else None)
    return DashboardInputs(title_facts, minute_facts, people, aliases, heat, quarter_facts)


def inputs_from_star(star: dict[str, DataFrame]) -> DashboardInputs:
    """Dashboard inputs computed from published star tables.

    The fact is summed up per title, per time of day and per day, each from the few
    columns that it takes; the sums are stored, so that no dashboard reads the fact again.
    """
    per_title = ["dim_title_id", "titleRuntimeMinutes", "episodeNumber", "dim_titleStartDate_id"]
    sums = lambda keys: star["fact_ratings"].groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum"))
    totals = lambda df, *keys: df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("fact_rows", "rated", "rating_sum")))
    start = star["dim_titleStartDate"].select("dim_titleStartDate_id", F.col("year").alias("release_year"))
    title_facts = (sums(per_title).join(star["dim_titles"], "dim_title_id").join(start, "dim_titleStartDate_id")
                   .select(F.col("dim_title_id").alias("title_key"), "titleType", "originalTitle", "seriesTitle", "genres",
                           F.col("titleRuntimeMinutes").alias("runtimeMinutes"),
                           "episodeNumber", "release_year", "fact_rows", "rated", "rating_sum"))
    times = star["dim_postedTime"].select("dim_postedTime_id", "hour", "minute")
    minute_facts = totals(sums(["dim_postedTime_id"]).join(times, "dim_postedTime_id"), "hour", "minute")
    dates = star["dim_postedDate"].select("dim_postedDate_id", "year", "quarter")
    quarter_facts = totals(sums(["dim_postedDate_id"]).join(dates, "dim_postedDate_id"), "year", "quarter")
    known_for = star["bridge_title_names"].withColumnRenamed("dim_title_id", "title_key")
    people = known_for.join(star["dim_names"].select("dim_name_id", "nconst", "primaryName", "primaryProfession"), "dim_name_id")
    aliases = star["bridge_title_akas"].join(star["dim_akas"].select("dim_akas_id", "title", "region"), "dim_akas_id")
    return DashboardInputs(stored(title_facts), stored(minute_facts), people.drop("dim_name_id"),
                           aliases.select(F.col("dim_title_id").alias("title_key"), "title", "region"),
                           known_for, quarter_facts)


# ---------------------------------------------------------------------------
# Dashboards
# ---------------------------------------------------------------------------

def avg_rating_by_release_year(inputs: DashboardInputs, max_year: int = 2024) -> DataFrame:
    """Mean fact rating per release year up to ``max_year``, best year first."""
    f = inputs.title_facts.where(F.col("release_year") <= max_year)
    g = f.groupBy("release_year").agg(F.sum("rating_sum").alias("s"), F.sum("rated").alias("n"))
    return g.select(_round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating"),
                    F.col("release_year").cast("long").alias("release_year")).orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("release_year").asc_nulls_last())


def hourly_activity(inputs: DashboardInputs) -> DataFrame:
    """Per hour: mean over its minutes with facts of the rated facts per minute, rounded."""
    m = inputs.minute_facts.where(F.col("fact_rows") > 0)
    return (m.groupBy("hour")
            .agg(F.round(F.avg(F.col("rated").cast("double")), 0).alias("avg_ratings_per_minute"))
            .select(F.col("hour").cast("long").alias("hour"), "avg_ratings_per_minute")
            .orderBy(F.col("hour").asc_nulls_last()))


def top_regional_series(inputs: DashboardInputs, region: str = "SK", k: int = 50) -> DataFrame:
    """Best-rated series with an alias in ``region`` equal to their original title.

    Each matching alias row adds the series' facts once more; series are
    grouped by their title text, so namesakes merge.
    """
    series = inputs.title_facts.where(F.col("titleType") == SERIES)
    matches = (inputs.aliases.where(F.col("region") == region)
               .groupBy(F.col("title_key").alias("_akey"), F.col("title").alias("_atitle"))
               .agg(F.count(F.lit(1)).alias("_a")))
    paired = series.join(matches, (F.col("title_key") == F.col("_akey"))
                         & (F.col("originalTitle") == F.col("_atitle")))
    g = paired.groupBy(F.col("originalTitle").alias("title")).agg(
        F.sum(F.col("rating_sum") * F.col("_a")).alias("s"),
        F.sum(F.col("rated") * F.col("_a")).alias("n"))
    return g.select("title", _round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating")).orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("title").asc_nulls_last()).limit(k)


def series_by_episode_count(inputs: DashboardInputs, k: int = 50) -> DataFrame:
    """Series titles by largest episode number among episodes with facts, then mean rating."""
    eps = inputs.title_facts.where(F.col("episodeNumber").isNotNull())
    g = eps.groupBy(F.col("seriesTitle").alias("series_title")).agg(
        F.max("episodeNumber").cast("long").alias("episode_count"),
        F.sum("rating_sum").alias("s"), F.sum("rated").alias("n"))
    return g.select("series_title", "episode_count",
                    _round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating")).orderBy(
        F.col("episode_count").desc_nulls_last(), F.col("avg_rating").desc_nulls_last(),
        F.col("series_title").asc_nulls_last()).limit(k)


def _movie_people(inputs: DashboardInputs, people: DataFrame) -> DataFrame:
    movies = inputs.title_facts.where(F.col("titleType") == MOVIE).select(
        "title_key", "fact_rows", "rated", "rating_sum")
    return lookup_join(people, movies, "title_key", heat=inputs.people_heat)


def most_prolific_actors(inputs: DashboardInputs,
                         professions: Sequence[str] = ("actor", "actress"),
                         k: int = 10) -> DataFrame:
    """People whose whole profession is one of ``professions``, by fact rows of known-for movies."""
    people = inputs.people.where(F.col("primaryProfession").isin(*professions))
    g = _movie_people(inputs, people).groupBy("nconst", "primaryName").agg(
        F.sum("rating_sum").alias("s"), F.sum("rated").alias("n"),
        F.sum("fact_rows").alias("title_count"))
    return g.select("nconst", F.col("primaryName").alias("name"),
                    _round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating"),
                    F.col("title_count").cast("long").alias("title_count")).orderBy(
        F.col("title_count").desc_nulls_last(), F.col("nconst").asc_nulls_last(), F.col("name").asc_nulls_last()).limit(k)


def longest_movie(inputs: DashboardInputs, k: int = 1) -> DataFrame:
    """Movie title text with the longest runtime, and the fact-weighted mean runtime under it."""
    movies = inputs.title_facts.where(F.col("titleType") == MOVIE)
    g = movies.groupBy(F.col("originalTitle").alias("title")).agg(
        F.sum(F.col("runtimeMinutes") * F.col("fact_rows")).alias("_rt"),
        F.sum("fact_rows").alias("_n"),
        F.max("runtimeMinutes").cast("long").alias("max_runtime"))
    return g.select("title", (F.col("_rt").cast("double") / F.col("_n")).alias("avg_runtime"),
                    "max_runtime").orderBy(
        F.col("max_runtime").desc_nulls_last(), F.col("title").asc_nulls_last()).limit(k)


def top_directors(inputs: DashboardInputs, profession: str = "director", k: int = 10) -> DataFrame:
    """People whose profession contains ``profession``, grouped by name, by rated facts then mean."""
    people = inputs.people.where(F.col("primaryProfession").contains(profession))
    g = _movie_people(inputs, people).groupBy(F.col("primaryName").alias("director")).agg(
        F.sum("rating_sum").alias("s"), F.sum("rated").alias("vote_count"))
    return g.select("director", _round2(_mean(F.col("s"), F.col("vote_count"))).alias("avg_rating"),
                    F.col("vote_count").cast("long").alias("vote_count")).orderBy(
        F.col("vote_count").desc_nulls_last(), F.col("avg_rating").desc_nulls_last(),
        F.col("director").asc_nulls_last()).limit(k)


def ratings_by_genre(inputs: DashboardInputs) -> DataFrame:
    """Fact rows and mean rating per genre; a title counts once for each of its genres."""
    genre = F.explode(F.split(F.col("genres"), ",", -1)).alias("genre")
    g = (inputs.title_facts.where(F.col("genres").isNotNull())
         .select(genre, "fact_rows", "rated", "rating_sum")
         .groupBy("genre")
         .agg(F.sum("fact_rows").alias("fact_rows"), F.sum("rating_sum").alias("s"),
              F.sum("rated").alias("n")))
    return g.select("genre", F.col("fact_rows").cast("long").alias("fact_rows"),
                    _round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating")).orderBy(
        F.col("fact_rows").desc_nulls_last(), F.col("genre").asc_nulls_last())


def ratings_by_release_decade(inputs: DashboardInputs) -> DataFrame:
    """Fact rows and mean rating per release century and decade, with their labels.

    Decades and centuries follow the release-date dimension:
    ``decade = (floor(year / 10) * 10) % 100``, ``century = floor(year / 100) + 1``.
    """
    year = F.col("release_year")
    g = inputs.title_facts.groupBy(
        (F.floor(year / 100) + 1).cast("long").alias("century"),
        (F.floor(year / 10) * 10 % 100).cast("long").alias("decade"),
    ).agg(F.sum("fact_rows").alias("fact_rows"), F.sum("rating_sum").alias("s"),
          F.sum("rated").alias("n"))
    return g.select(
        "century", "decade",
        F.concat(F.col("decade").cast("string"), F.lit("s")).alias("decadeStr"),
        F.concat(F.col("century").cast("string"), F.lit(". century")).alias("centuryStr"),
        F.col("fact_rows").cast("long").alias("fact_rows"),
        _round2(_mean(F.col("s"), F.col("n"))).alias("avg_rating"),
    ).orderBy(F.col("century").asc_nulls_last(), F.col("decade").asc_nulls_last())


def ratings_by_posting_quarter(inputs: DashboardInputs) -> DataFrame:
    """Fact rows and mean rating per year and quarter of the posting date."""
    q = inputs.quarter_facts
    return q.select(
        "year", "quarter", F.col("fact_rows").cast("long").alias("fact_rows"),
        _round2(_mean(F.col("rating_sum"), F.col("rated"))).alias("avg_rating"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last())


DASHBOARDS = {
    "avg_rating_by_release_year": avg_rating_by_release_year,
    "hourly_activity": hourly_activity,
    "top_regional_series": top_regional_series,
    "series_by_episode_count": series_by_episode_count,
    "most_prolific_actors": most_prolific_actors,
    "longest_movie": longest_movie,
    "top_directors": top_directors,
}


def ratings_by_region(inputs: DashboardInputs) -> DataFrame:
    """Titles, rated facts and mean rating per region in which a title has an alias."""
    places = inputs.aliases.where(F.col("region").isNotNull()).select("title_key", "region").distinct()
    g = places.join(inputs.title_facts, "title_key").groupBy("region").agg(
        F.countDistinct("title_key").alias("titles"), F.sum("rated").alias("rating_count"), F.sum("rating_sum").alias("_sum"))
    return g.select("region", "titles", "rating_count", _round2(_mean(F.col("_sum"), F.col("rating_count"))).alias("avg_rating"))


def crew_ratings(crews: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """How the titles of every director and writer are rated, from the comma-joined crew lists.

    Ratings become one row per title before they meet the crews, so a title
    that holds a large share of all ratings costs one row per crew member.
    """
    roles = F.explode(F.array(F.struct(F.lit("director").alias("role"), F.col("directors").alias("people")),
                              F.struct(F.lit("writer").alias("role"), F.col("writers").alias("people")))).alias("r")
    people = (crews.select("tconst", roles).select("tconst", "r.role", F.explode(F.split("r.people", ",")).alias("nconst"))
              .select("tconst", "role", F.expr("trim(BOTH ' ' FROM nconst)").alias("nconst"))
              .where(F.col("nconst") != "").distinct())
    rated = ratings.where(F.col("rating").isNotNull()).groupBy("tconst").agg(
        F.count("rating").alias("_n"), F.sum("rating").alias("_sum"))
    g = people.join(rated, "tconst").groupBy("nconst", "role").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("_n").alias("rating_count"), F.sum("_sum").alias("_sum"))
    return g.join(names.select("nconst", F.col("primaryName").alias("name")), "nconst", "left").select(
        "nconst", "role", "name", "titles", "rating_count", _round2(F.col("_sum") / F.col("rating_count")).alias("avg_rating"))
