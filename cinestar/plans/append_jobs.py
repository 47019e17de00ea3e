"""Adding newly posted ratings to the published star, without rebuilding it.

A batch of ratings adds rows to the rating fact and to the two calendar
dimensions of posting; everything stored keeps its key, and new rows take the
next ones.  The three tables and the list of loaded batches go live in one
step, so a batch that stopped halfway has added nothing and can be sent again,
and one that was loaded before adds nothing the second time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators import star
from cinestar.operators.keys import stored
from cinestar.plans.refresh_jobs import STAR_NS, publish_star
from cinestar.sources.catalog import live_versions, publish_together, write_version

BATCHES = "rating_batches"
#: What each title adds to its ratings (``star.fact_titles``), kept from the first load for the batches that follow.
RATED_TITLES = "rated_titles"
BATCH_COLUMNS = "batch long, facts_added long, dates_added long, times_added long, last_fact_id long"
SECONDS = "hour * 3600 + minute * 60 + int(substring(time, 7, 2))"


def load_first_ratings(s: star.StagingTables, batch: int, namespace: str = STAR_NS) -> DataFrame:
    """Publish the star of staging tables whose ratings are the first batch; returns the list of loaded batches."""
    spark, tables = s.titles.sparkSession, publish_star(s, namespace, RATED_TITLES)
    row = [(batch, *(tables[t].count() for t in ("fact_ratings", "dim_postedDate", "dim_postedTime")), _highest(tables["fact_ratings"]))]
    batches = spark.createDataFrame(row, BATCH_COLUMNS)
    return publish_together(spark, namespace, {BATCHES: write_version(batches, namespace, BATCHES)})[BATCHES]


def _highest(table: DataFrame) -> int:
    """The highest key of a star table, which is its first column; 0 if it is empty."""
    return table.agg(F.max(table.columns[0])).first()[0] or 0


def _added(known: DataFrame, arriving: DataFrame, natural: str) -> DataFrame:
    """Rows of ``arriving`` whose ``natural`` key is new, keyed after those of ``known`` in their own order."""
    key = known.columns[0]
    new = arriving.join(known.select(F.col(natural).alias("_known")), F.col(natural).eqNullSafe(F.col("_known")), "left_anti")
    ranked = star.small_dense_key(new.drop(key), [natural], key)
    return stored(ranked.withColumn(key, F.col(key) + _highest(known)).select(*known.columns))


def append_ratings(s: star.StagingTables, batch: int, namespace: str = STAR_NS) -> DataFrame:
    """Add the ratings of ``s`` to the published star as ``batch``; returns the list of loaded batches.

    The other tables of ``s`` are the ones that the star was built from; what the facts
    need of them was stored with the star.
    """
    spark = s.titles.sparkSession
    live = {name: spark.table(f"`{namespace}`.`{name}`") for name in live_versions(spark, namespace)}
    if not live[BATCHES].where(F.col("batch") == batch).isEmpty():
        return live[BATCHES]
    dates = _added(live["dim_postedDate"], star.dim_posted_date(s.ratings), "date")
    times = _added(live["dim_postedTime"], star.dim_posted_time(s.ratings), "time")
    lookup = live["dim_postedTime"].union(times).where("time is not null").withColumn("sod", F.expr(SECONDS))
    # Facts are numbered 1..N, so their number, which the files' footers give, is also their highest key.
    last = live["fact_ratings"].count()
    facts = star.fact_ratings(s.ratings, live[RATED_TITLES], lookup, live["dim_postedDate"].union(dates))
    added = {"fact_ratings": facts.withColumn("fact_rating_id", F.col("fact_rating_id") + last), "dim_postedDate": dates, "dim_postedTime": times}
    written = {name: write_version(df, namespace, name) for name, df in added.items()}
    counts = [spark.read.parquet(folder).count() for folder in written.values()]
    row = spark.createDataFrame([(batch, *counts, last + counts[0])], BATCH_COLUMNS)
    return publish_together(spark, namespace, written | {BATCHES: write_version(row, namespace, BATCHES)}, append=True)[BATCHES]


def with_ratings(s: star.StagingTables, ratings: DataFrame) -> star.StagingTables:
    """The same staging tables with other ratings."""
    return replace(s, ratings=ratings)
