"""Reading a folder of raw tables and turning it into staging inputs.

A data folder holds one Parquet table per raw file: ``title_basics`` (with
years, before preparation), ``title_akas``, ``title_crew``, ``title_episode``,
``title_principals``, ``title_ratings`` (individual ratings), ``rating_means``
(one mean per title), ``name_basics`` and ``staged_lines`` (raw lines of the
staged tab-separated files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.operators.prepare import DEFAULT_AS_OF_YEAR, DEFAULT_SEED, enrich_titles
from cinestar.operators.star import StagingTables
from cinestar.session import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: table(spark, data_dir, n) for n in names}


def prepared_staging(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     as_of_year: int = DEFAULT_AS_OF_YEAR) -> StagingTables:
    """Staging inputs from raw tables: titles prepared, the rest as they are."""
    t = tables(spark, data_dir, "title_basics", "title_akas", "title_episode",
               "title_ratings", "title_principals", "name_basics")
    return StagingTables(
        titles=enrich_titles(t["title_basics"], seed, as_of_year),
        akas=t["title_akas"],
        episodes=t["title_episode"],
        ratings=t["title_ratings"],
        principals=t["title_principals"],
        names=t["name_basics"],
    )
