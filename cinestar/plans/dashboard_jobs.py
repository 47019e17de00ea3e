"""The seven dashboards as jobs over a folder of raw tables.

Each job prepares titles (seed 42) and computes credit-weighted title facts
directly from the staging tables (``dashboards.inputs_from_staging``), which
gives the same answers as querying the expanded rating fact without
materializing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.operators import dashboards
from cinestar.plans.inputs import prepared_staging, tables


def _inputs(spark: SparkSession, data_dir: str, people: bool = False,
            aliases: bool = False, series_titles: bool = False,
            minutes: bool = False) -> dashboards.DashboardInputs:
    s = prepared_staging(spark, data_dir)
    return dashboards.inputs_from_staging(
        s.titles, s.episodes, s.ratings, s.principals,
        names=s.names if people else None, akas=s.akas if aliases else None,
        series_titles=series_titles, minutes=minutes)


def avg_rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per release year up to 2024, best year first."""
    return dashboards.avg_rating_by_release_year(_inputs(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ratings per minute for each hour of the day."""
    return dashboards.hourly_activity(_inputs(spark, data_dir, minutes=True))


def top_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 series with a Slovak alias equal to their original title."""
    return dashboards.top_regional_series(_inputs(spark, data_dir, aliases=True))


def series_by_episode_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 series by highest episode number, with their mean rating."""
    return dashboards.series_by_episode_count(_inputs(spark, data_dir, series_titles=True))


def most_prolific_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 actors and actresses by fact rows over their known-for movies."""
    return dashboards.most_prolific_actors(_inputs(spark, data_dir, people=True))


def longest_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie title with the longest runtime and its mean runtime."""
    return dashboards.longest_movie(_inputs(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 people whose profession mentions director, by rating count then mean."""
    return dashboards.top_directors(_inputs(spark, data_dir, people=True))


def ratings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and mean rating per genre."""
    return dashboards.ratings_by_genre(_inputs(spark, data_dir))


def ratings_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and mean rating per release century and decade."""
    return dashboards.ratings_by_release_decade(_inputs(spark, data_dir))


def ratings_by_posting_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and mean rating per year and quarter of posting."""
    return dashboards.ratings_by_posting_quarter(_inputs(spark, data_dir))


def ratings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, facts and mean rating per region in which titles have an alias."""
    return dashboards.ratings_by_region(_inputs(spark, data_dir, aliases=True))


def crew_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, ratings and mean rating of every director and writer."""
    t = tables(spark, data_dir, "title_crew", "title_ratings", "name_basics")
    return dashboards.crew_ratings(t["title_crew"], t["title_ratings"], t["name_basics"])
