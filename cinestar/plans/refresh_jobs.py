"""Full refreshes: staged lines -> staging -> star -> dashboards, repeatably.

Every table is replaced whole on each run, dimensions before the fact, and
staging tables are dropped only after the star is written and has passed
its key checks.  A rerun, or a run restarted after a stop, rewrites the same
tables: keys and imputed values depend only on the data and the seed.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators import audits, dashboards, prepare, star, title_update
from cinestar.operators.keys import materialize, stored
from cinestar.plans.inputs import prepared_staging, table, tables
from cinestar.plans.prepare_jobs import PREPARED_TITLE_HEADER
from cinestar.sources import staging, tsv
from cinestar.sources.catalog import drop_staging, publish, publish_together, work_folder, write_version
from cinestar.sources.downloads import judge_download, load_downloads, loaded_rows

log = logging.getLogger(__name__)

STAGING_NS, STAR_NS, DASHBOARD_NS = "staging", "star", "dashboards"


def _staging_tables(t: dict[str, DataFrame]) -> star.StagingTables:
    return star.StagingTables(titles=t["title_basics"], akas=t["title_akas"],
                              episodes=t["title_episode"], ratings=t["title_ratings"],
                              principals=t["title_principals"], names=t["name_basics"])


def publish_star(s: star.StagingTables, namespace: str = STAR_NS, fact_titles: str | None = None) -> dict[str, DataFrame]:
    """Build, check and then publish the nine star tables (dimensions first).

    The tables go live together, in one step, after all of them are written and have
    passed the key checks; a failed check or a stop leaves the previous star in place.
    ``fact_titles`` names a further table, of what each title adds to its ratings, that
    goes live with them.  Titles are prepared once, for all tables and checks that read them.
    """
    spark = s.titles.sparkSession
    s = replace(s, titles=stored(s.titles.select(*star.TITLE_COLUMNS)))
    builder = star.StarBuilder(s)
    builder.compute_all()
    written = {name: write_version(builder.table(name), namespace, name) for name in star.STAR_TABLES}
    candidate = {name: spark.read.parquet(path) for name, path in written.items()}
    audits.assert_star_valid(audits.star_key_check(candidate, audits.expected_fact_rows(s)))
    if fact_titles:
        written[fact_titles] = write_version(builder.fact_titles, namespace, fact_titles)
    return publish_together(spark, namespace, written)


def _row_counts(spark: SparkSession, named: dict[str, DataFrame], label: str) -> DataFrame:
    rows = [(name, df.count()) for name, df in named.items()]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def refresh_from_lines(lines: DataFrame, staging_ns: str = STAGING_NS,
                       star_ns: str = STAR_NS) -> dict[str, DataFrame]:
    """Load staged lines, publish the star from staging, then drop staging."""
    spark = lines.sparkSession
    staging.load_all(lines, staging_ns)
    loaded = staging.read_staging(spark, staging_ns)
    published = publish_star(_staging_tables(loaded), star_ns)
    drop_staging(spark, staging_ns)
    return published


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines -> staging -> star; one row per star table with its row count.

    Titles are taken as loaded (their dates are already in the staged file).
    """
    published = refresh_from_lines(table(spark, data_dir, "staged_lines"))
    return _row_counts(spark, published, "table_name")


def download_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder of downloaded (gzip) files -> staging -> star; line counts per file.

    ``data_dir`` holds the files themselves, several per kind; they stay as they are.
    """
    report = load_downloads(spark, data_dir, STAGING_NS)
    publish_star(_staging_tables(staging.read_staging(spark, STAGING_NS)))
    drop_staging(spark, STAGING_NS)
    return report


def apply_title_download(published: DataFrame, titles: DataFrame, episodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Update a published title dimension with downloaded title and episode ``lines``.

    ``titles`` (with years) and ``episodes`` are the rows that the dimension was built from.
    """
    judged = lambda name: materialize(judge_download(tsv.lines_of_table(lines, name), name))
    newer = lambda name: title_update.newest_rows(loaded_rows(judged(name), name, "file", "line_no"), "tconst")
    return title_update.update_titles(
        published, prepare.enrich_titles(title_update.replace_rows(titles, newer("title_basics"), "tconst")),
        title_update.replace_rows(episodes, newer("title_episode"), "tconst"))


def title_dimension_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newer title and episode files to the published title dimension, keeping every key."""
    t = tables(spark, data_dir, "title_basics", "title_episode", "raw_lines")
    replace = lambda df: publish_together(spark, STAR_NS, {"dim_titles": write_version(df, STAR_NS, "dim_titles")})["dim_titles"]
    published = replace(star.dim_titles(prepare.enrich_titles(t["title_basics"]), t["title_episode"]))
    updated = apply_title_download(published, t["title_basics"], t["title_episode"], t["raw_lines"])
    replace(updated.drop("change"))
    return updated


def publish_dashboards(star_tables: dict[str, DataFrame],
                       namespace: str = DASHBOARD_NS) -> dict[str, DataFrame]:
    """Run the seven dashboards over a published star and publish each result.

    Results are small (at most one row per release year); each is written as
    a single file so its row order is kept.
    """
    inputs = dashboards.inputs_from_star(star_tables)
    out = {}
    for name, query in dashboards.DASHBOARDS.items():
        out[name] = publish(query(inputs).coalesce(1), namespace, name)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables -> published star -> seven published dashboards; rows per dashboard."""
    published = publish_star(prepared_staging(spark, data_dir))
    results = publish_dashboards(published)
    return _row_counts(spark, results, "dashboard")


# Raw tables staged as files, by staged file name prefix.
RAW_FILE_TABLES = {
    "title.akas": "title_akas",
    "title.crew": "title_crew",
    "title.episode": "title_episode",
    "title.principals": "title_principals",
    "name.basics": "name_basics",
}


def stage_raw_files(spark: SparkSession, data_dir: str, stage_dir: str,
                    seed: int = prepare.DEFAULT_SEED,
                    as_of_year: int = prepare.DEFAULT_AS_OF_YEAR) -> None:
    """Write the seven staged files (gzip TSV folders) from the raw tables.

    Titles and ratings are prepared first; the other five are staged as they are.
    """
    raw = tables(spark, data_dir, "title_basics", "rating_means", *RAW_FILE_TABLES.values())
    titles = prepare.enrich_titles(raw["title_basics"], seed, as_of_year)
    tsv.write_tsv(titles.toDF(*PREPARED_TITLE_HEADER), f"{stage_dir}/title.basics.tsv.gz", "gzip")
    ratings = prepare.expand_ratings(raw["rating_means"], seed, as_of_year)
    tsv.write_tsv(ratings, f"{stage_dir}/title.ratings.tsv.gz", "gzip")
    for prefix, name in RAW_FILE_TABLES.items():
        tsv.write_tsv(raw[name], f"{stage_dir}/{prefix}.tsv.gz", "gzip")


def end_to_end_refresh(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Raw tables -> prepared staged files -> staging -> star -> dashboards.

    Returns one row per produced table: ``stage`` (staging, star or
    dashboards), ``table_name`` and ``row_count``.  The staging counts are the
    loaded rows, taken before staging is dropped.
    """
    stage = stage_dir or work_folder(spark, "stage")
    stage_raw_files(spark, data_dir, stage)
    lines = tsv.read_staged_files(spark, stage, whole_folders=True)
    counts = staging.load_counts(staging.load_all(lines, STAGING_NS)).collect()
    staged_counts = [("staging", r["table_name"], r["rows_loaded"]) for r in counts]
    published = publish_star(_staging_tables(staging.read_staging(spark, STAGING_NS)))
    drop_staging(spark, STAGING_NS)
    results = publish_dashboards(published)
    rows = staged_counts
    rows += [("star", n, df.count()) for n, df in published.items()]
    rows += [("dashboards", n, df.count()) for n, df in results.items()]
    for r in rows:
        log.info("%s.%s: %d rows", *r)
    return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")


def star_refresh_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a full star refresh put in quarantine, read back after staging is dropped."""
    refresh_from_lines(table(spark, data_dir, "staged_lines"))
    return spark.table(f"`{STAGING_NS}`.`{staging.REJECTS_TABLE}`").select("file", "line_no", "line", "kind", "column")


#: Per dashboard: the columns read back as item, average and amount.
READ_BACK = {
    "avg_rating_by_release_year": ("release_year", "avg_rating", None),
    "hourly_activity": ("hour", "avg_ratings_per_minute", None),
    "top_regional_series": ("title", "avg_rating", None),
    "series_by_episode_count": ("series_title", "avg_rating", "episode_count"),
    "most_prolific_actors": ("nconst", "avg_rating", "title_count"),
    "longest_movie": ("title", "avg_runtime", "max_runtime"),
    "top_directors": ("director", "avg_rating", "vote_count"),
}


def _read_back(published: dict[str, DataFrame]) -> DataFrame:
    """Published dashboards as one table, numbered in their row order.

    Each published dashboard is one file of at most a row per release year,
    so its rows are numbered as they stand in the file.
    """
    out = None
    for name, df in published.items():
        item, average, amount = READ_BACK[name]
        rows = df.select(
            F.lit(name).alias("dashboard"), (F.monotonically_increasing_id() + 1).alias("position"),
            F.col(item).cast("string").alias("item"), F.col(average).cast("double").alias("average"),
            (F.col(amount) if amount else F.lit(None)).cast("long").alias("amount"))
        out = rows if out is None else out.unionByName(rows)
    return out


def stored_star_dashboards(spark: SparkSession, namespace: str = STAR_NS) -> DataFrame:
    """Run the seven dashboards on the star that the last refresh published, publish them, and read them back.

    Nothing is loaded or rebuilt, and the star's tables stay as they are.
    """
    return _read_back(publish_dashboards({name: spark.table(f"`{namespace}`.`{name}`") for name in star.STAR_TABLES}))


def dashboard_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star, run the seven dashboards on it, publish them and read them back in row order."""
    publish_star(prepared_staging(spark, data_dir))
    return stored_star_dashboards(spark)
