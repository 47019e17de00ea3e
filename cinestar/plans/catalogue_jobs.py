"""Jobs on the catalogue itself: its export, its people's connections, and what a newer download changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.operators import changes, documents, separation
from cinestar.plans.inputs import table, tables
from cinestar.sources.catalog import work_folder


def title_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every title with its people, regions, rating and series as a line of JSON."""
    t = tables(spark, data_dir, "title_basics", "title_akas", "title_crew", "title_episode", "title_principals",
               "rating_means", "name_basics")
    return documents.write_documents(documents.title_documents(*t.values()), work_folder(spark, "title-documents"))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every actor, in shared titles, from the one who acted in the most titles."""
    return separation.degrees_of_separation(table(spark, data_dir, "title_principals"), table(spark, data_dir, "name_basics"))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a known title or person that a newer download changes, and the ids it adds."""
    return changes.download_changes(table(spark, data_dir, "raw_lines"), tables(spark, data_dir, "title_basics", "name_basics"))
