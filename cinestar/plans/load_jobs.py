"""Staging-load jobs over the staged lines table of a data folder.

``staged_lines`` holds the raw lines of the staged tab-separated files
(``file, line_no, line``).  The jobs scan, judge and load them with the
fixed layouts, publish the typed staging tables into namespace ``staging``
and return their rows or their load summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.plans.inputs import table
from cinestar.sources import staging, tsv
from cinestar.sources.catalog import publish, work_folder
from cinestar.sources.downloads import report_downloads


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_lines")


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged data line as its raw field list."""
    return tsv.scan_tsv(_lines(spark, data_dir))


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each staged data line loads under its table's layout."""
    return tsv.judge_all(_lines(spark, data_dir)).select("file", "line_no", "loaded")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected staged lines with the first failing field and the kind of fault."""
    return tsv.judge_all(_lines(spark, data_dir)).where(~F.col("loaded")).select(
        "file", "line_no", "line", "kind", "column", "position")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: status, counts and the place of the first error."""
    return tsv.load_report_all(_lines(spark, data_dir))


def _load_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staging.load_table(_lines(spark, data_dir), name).rows


def load_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.basics lines into staging.title_basics."""
    return _load_one(spark, data_dir, "title_basics")


def load_title_akas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.akas lines into staging.title_akas."""
    return _load_one(spark, data_dir, "title_akas")


def load_title_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.crew lines into staging.title_crew."""
    return _load_one(spark, data_dir, "title_crew")


def load_title_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.episode lines into staging.title_episode."""
    return _load_one(spark, data_dir, "title_episode")


def load_title_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.principals lines into staging.title_principals."""
    return _load_one(spark, data_dir, "title_principals")


def load_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged title.ratings lines into staging.title_ratings."""
    return _load_one(spark, data_dir, "title_ratings")


def load_name_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged name.basics lines into staging.name_basics."""
    return _load_one(spark, data_dir, "name_basics")


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven staging tables (with rejects and reports); counts per table."""
    return staging.load_counts(staging.load_all(_lines(spark, data_dir)))


def download_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downloaded file: load status, lines loaded and rejected, and the place of the first error."""
    return report_downloads(table(spark, data_dir, "raw_lines"))


def tsv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings as a tab-separated folder and read it back as lines."""
    path = out_dir or work_folder(spark, "ratings-tsv")
    tsv.write_tsv(table(spark, data_dir, "title_ratings").select("tconst", "rating", "timestamp"), path)
    return tsv.read_tsv_folder(spark, path)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish title_episode into namespace staging twice; the second replaces the first."""
    episodes = table(spark, data_dir, "title_episode")
    publish(episodes, "staging", "title_episode")
    return publish(episodes, "staging", "title_episode")
