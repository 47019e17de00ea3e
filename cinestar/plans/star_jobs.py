"""Jobs that build star tables and audits from a folder of raw tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Titles are
prepared with the default seed (42) and as-of year (2024) first, exactly as
the ELT does before staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.operators import audits, star
from cinestar.operators.keys import with_surrogate_key
from cinestar.plans.inputs import prepared_staging, table, tables


def dim_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the days on which ratings were posted."""
    return star.dim_posted_date(table(spark, data_dir, "title_ratings"))


def dim_posted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day dimension of rating posts at second grain."""
    return star.dim_posted_time(table(spark, data_dir, "title_ratings"))


def dim_title_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of (imputed) title release dates with decade and century labels."""
    return star.dim_title_start_date(prepared_staging(spark, data_dir).titles)


def dim_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title dimension: movies, series and linked episodes."""
    s = prepared_staging(spark, data_dir)
    return star.dim_titles(s.titles, s.episodes)


def dim_akas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias dimension: every alias row with a dense key."""
    return star.dim_akas(table(spark, data_dir, "title_akas"))


def bridge_title_akas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-to-alias bridge."""
    s = prepared_staging(spark, data_dir)
    return star.bridge_title_akas(star.dim_titles(s.titles, s.episodes), star.dim_akas(s.akas))


def dim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person dimension."""
    return star.dim_names(table(spark, data_dir, "name_basics"))


def bridge_title_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-to-known-for-title bridge."""
    return star.StarBuilder(prepared_staging(spark, data_dir)).bridge_title_names


def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating fact at rating x credit grain with its four dimension keys."""
    return star.StarBuilder(prepared_staging(spark, data_dir)).fact_ratings


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys 1..N over all ratings in (timestamp, tconst, rating) order."""
    ratings = table(spark, data_dir, "title_ratings").select("tconst", "rating", "timestamp")
    keyed = with_surrogate_key(ratings, ["timestamp", "tconst", "rating"], "surrogate_key")
    return keyed.select("surrogate_key", "tconst", "rating", "timestamp")


def star_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star and check dense keys, resolvable keys and the fact count."""
    s = prepared_staging(spark, data_dir)
    built = star.build_star(s)
    return audits.star_key_check(built, audits.expected_fact_rows(s))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title with facts: rating rows, credit rows and fact rows."""
    s = prepared_staging(spark, data_dir)
    return audits.fact_fanout(audits.eligible_fact_titles(star.title_rows(s.titles, s.episodes), s.principals), s.ratings)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct, repeated and NULL values of each declared primary key."""
    return audits.duplicate_key_audit(tables(spark, data_dir, *{t for t, _ in audits.DECLARED_KEYS}))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and orphaned values of each declared reference."""
    names = {c for c, _, _, _ in audits.DECLARED_REFERENCES} | {p for _, _, p, _ in audits.DECLARED_REFERENCES}
    return audits.foreign_key_audit(tables(spark, data_dir, *names))


def rated_titles_without_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated titles that no credit row names, so they have no facts."""
    t = tables(spark, data_dir, "title_ratings", "title_principals")
    return audits.rated_titles_without_credits(t["title_ratings"], t["title_principals"])
