"""Structured Streaming: loading staged rating lines and the hourly dashboard.

``start_rating_line_load`` judges a stream of staged lines ``(file, line_no,
line)`` with the rating layout and writes two outputs: accepted rows to the
staging rating folder and rejected lines (with the first failing field) to a
quarantine folder.  Both are Parquet file sinks, whose commit log gives
exactly-once output: a restart from the same checkpoint resumes where the
last committed batch ended, never duplicating or losing a line.  The judging
is a stateless projection, so arrival order and batch sizes do not matter.

``start_hourly_activity`` keeps, per (hour, minute) of the day, the number
of facts and of rated facts as ratings arrive (each rating counts once per
credit of its title, as in the rating fact).  State is bounded by the
1,440 minutes of a day whatever the volume, lives in the checkpoint, and
survives restarts; late ratings simply update their minute.  After every
batch the hourly averages are recomputed from that small state and written
as a new result folder named by the batch; ``read_hourly_activity`` reads
the newest complete one.  Nothing is overwritten, so a replayed batch can
only add a folder holding the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestar.functions.calendar import seconds_of_day
from cinestar.operators import dashboards
from cinestar.operators.joins import lookup_join
from cinestar.operators.keys import materialize
from cinestar.operators.star import credit_counts, title_rows
from cinestar.sources.tsv import accepted_rows, check_lines, lines_of_table, rejected_lines

STAGED_LINE_SCHEMA = "file string, line_no bigint, line string"
HOURLY_SCHEMA = "hour bigint, avg_ratings_per_minute double"
RATING_SCHEMA = "tconst string, rating double, timestamp timestamp_ntz"


def start_rating_line_load(lines: DataFrame, table_path: str, quarantine_path: str,
                           checkpoint_path: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two sinks of a streaming rating load; returns both queries.

    ``lines`` is a streaming frame of staged lines; only files named
    ``title.ratings...`` are read.
    """
    checked = check_lines(lines_of_table(lines, "title_ratings"), "title_ratings")
    outputs = [
        ("rows", accepted_rows(checked, "title_ratings"), table_path),
        ("rejects", rejected_lines(checked), quarantine_path),
    ]
    queries = []
    for label, df, path in outputs:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_path}/{label}")
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def eligible_credit_weights(titles: DataFrame, episodes: DataFrame,
                            principals: DataFrame) -> DataFrame:
    """(tconst, p) for titles that can have facts: credits per eligible title."""
    rows = title_rows(titles, episodes).where(
        F.col("runtimeMinutes").isNotNull() & F.col("startDate").isNotNull())
    return rows.select("tconst").join(credit_counts(principals), "tconst")


def minute_counts(ratings: DataFrame, weights: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Streaming (hour, minute, fact_rows, rated) over the facts of arriving ratings.

    Titles that are hot among the ``known`` ratings are spread over several tasks.
    """
    ts = F.col("timestamp")
    sod = seconds_of_day(ts)
    timed = ratings.where(ts.isNotNull())
    facts = timed.join(weights, "tconst") if known is None else lookup_join(timed, weights, "tconst", heat=known)
    return facts.groupBy(
        F.floor(sod / 3600).cast("long").alias("hour"),
        F.floor((sod % 3600) / 60).cast("long").alias("minute"),
    ).agg(F.sum("p").alias("fact_rows"),
          F.sum(F.when(F.col("rating").isNotNull(), F.col("p")).otherwise(F.lit(0))).alias("rated"))


def start_hourly_activity(ratings: DataFrame, weights: DataFrame, result_path: str, checkpoint_path: str,
                          available_now: bool = True, known: DataFrame | None = None) -> StreamingQuery:
    """Maintain the hourly-activity dashboard at ``result_path`` as ratings stream in.

    ``weights`` (the fixed title side, ``eligible_credit_weights``) is
    computed once into the checkpoint folder when the stream starts, so
    micro-batches join against stored rows instead of recomputing the
    title and credit joins.

    ``known`` is a stored table of ratings like those that will arrive, such as
    the staging table or what has landed so far.  A stream cannot be sampled, so
    its hot titles are looked up there at every start; without it, all
    ratings of a title in a batch are joined by one task.
    """
    counts = minute_counts(ratings, materialize(weights), known)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        inputs = dashboards.DashboardInputs(None, batch, None, None)
        folder = f"{result_path}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        dashboards.hourly_activity(inputs).coalesce(1).write.mode("errorifexists").parquet(folder)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_activity(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest hourly result written by ``start_hourly_activity``.

    Each batch folder holds one file, written and committed whole, so the
    rows of the highest-numbered batch folder are the current dashboard.
    """
    try:
        rows = spark.read.schema(HOURLY_SCHEMA).parquet(f"{result_path}/batch-*")
    except AnalysisException:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    tagged = rows.withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"/(batch-[^/]+)/[^/]+$", 1))
    latest = tagged.agg(F.max("_batch").alias("_batch"))
    return tagged.join(F.broadcast(latest), "_batch").drop("_batch").orderBy("hour")
