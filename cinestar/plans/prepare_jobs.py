"""Preparation jobs: year filter, imputed dates and times, expanded ratings.

The two ``prepare_*_file`` jobs also write the prepared tab-separated file
(into ``out_dir``, by default a new folder under the shared checkpoint
folder) and return the rows that it holds.  What they wrote is counted during
the write and published as the one-row tables ``staging.prepared_titles_report``
and ``staging.prepared_ratings_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinestar.operators import prepare
from cinestar.plans.inputs import table
from cinestar.sources.catalog import publish, work_folder
from cinestar.sources.tsv import write_tsv


def valid_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles with a start year and no end year before it."""
    return prepare.filter_valid_years(table(spark, data_dir, "title_basics"))


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed start date within each title's start year."""
    return prepare.year_to_date(table(spark, data_dir, "title_basics"))


def impute_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed whole-second time of day per rated title."""
    return prepare.impute_time_of_day(table(spark, data_dir, "rating_means"))


def bounded_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed last-update timestamp within the title's year window."""
    return prepare.bounded_timestamp(table(spark, data_dir, "title_basics"))


def enrich_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles prepared for staging (dates and last update imputed)."""
    return prepare.enrich_titles(table(spark, data_dir, "title_basics"))


def expand_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual timestamped ratings expanded from each title's mean."""
    return prepare.expand_ratings(table(spark, data_dir, "rating_means"))


def prep_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles read and kept; means read and those that fell back to one row."""
    return prepare.prep_counts(table(spark, data_dir, "title_basics"),
                               table(spark, data_dir, "rating_means"))


# Header of the prepared title file: the raw year names are kept for the
# date columns, and the new column is appended.
PREPARED_TITLE_HEADER = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                         "startYear", "endYear", "runtimeMinutes", "genres", "lastUpdate"]


def write_prepared_titles(titles: DataFrame, path: str) -> int:
    """Write prepared titles as the staged title file (header keeps the year names); returns their number."""
    written = Observation()
    write_tsv(titles.toDF(*PREPARED_TITLE_HEADER).observe(written, F.count(F.lit(1)).alias("titles")), path)
    return written.get["titles"]


def write_prepared_ratings(means: DataFrame, path: str) -> dict[str, int]:
    """Expand mean ratings into the staged rating file: tconst, rating, timestamp.

    Returns how many ``titles`` were processed and how many ``fallbacks`` got one row only.
    """
    seen = Observation()
    fallback = prepare.mean_in_tenths(F.col("averageRating")).isNull()
    counted = means.observe(seen, F.count(F.lit(1)).alias("titles"), F.count_if(fallback).alias("fallbacks"))
    write_tsv(prepare.expand_ratings(counted), path)
    return seen.get


def prepare_title_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared title file; return the prepared rows that were written.

    The draws are repeatable, so the returned frame equals the file's rows.
    """
    path = out_dir or work_folder(spark, "prepared-titles")
    prepared = prepare.enrich_titles(table(spark, data_dir, "title_basics"))
    report = [(path, write_prepared_titles(prepared, path))]
    publish(spark.createDataFrame(report, "file string, titles_written long"), "staging", "prepared_titles_report")
    return prepared


def prepare_rating_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared rating file; return the rating rows that were written."""
    path = out_dir or work_folder(spark, "prepared-ratings")
    means = table(spark, data_dir, "rating_means")
    counts = write_prepared_ratings(means, path)
    report = [(path, counts["titles"], counts["fallbacks"])]
    publish(spark.createDataFrame(report, "file string, titles_processed long, fallbacks long"), "staging", "prepared_ratings_report")
    return prepare.expand_ratings(means)
