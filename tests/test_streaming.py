"""Streaming loads resume after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cinestar.operators import joins
from cinestar.streaming.ratings import (
    RATING_SCHEMA, STAGED_LINE_SCHEMA, eligible_credit_weights, read_hourly_activity,
    start_hourly_activity, start_rating_line_load,
)


def run_all(queries):
    for q in queries:
        q.awaitTermination()


def test_rating_line_stream_restarts_exactly_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    # Made-up staged rating lines for the test; line 1 of each file is its header.
    batches = [
        [("title.ratings-a", 1, "tconst\trating\ttimestamp"), ("title.ratings-a", 2, "tt1\t7.0\t2020-01-01T10:00:00"),
         ("title.ratings-a", 3, "tt1\tabc\t2020-01-01T10:00:00"), ("title.basics-a", 1, "ignored")],
        [("title.ratings-a", 4, "tt2\t8\t2021-02-03T04:05:06"), ("title.ratings-b", 1, "h"),
         ("title.ratings-b", 2, "tt3\t\\N\t2022-01-01T00:00:00"), ("title.ratings-b", 3, "tt3\t5.0")],
    ]

    def start():
        stream = spark.readStream.schema(STAGED_LINE_SCHEMA).parquet(landing)
        return start_rating_line_load(stream, os.path.join(run, "rows"), os.path.join(run, "rejects"),
                                      os.path.join(run, "checkpoint"))

    for batch in batches:
        spark.createDataFrame(batch, STAGED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_all(start())
    rows = sorted(tuple(r) for r in spark.read.parquet(os.path.join(run, "rows")).collect())
    assert rows == [("tt1", 7.0, dt.datetime(2020, 1, 1, 10, 0)), ("tt2", 8.0, dt.datetime(2021, 2, 3, 4, 5, 6)),
                    ("tt3", None, dt.datetime(2022, 1, 1, 0, 0))]
    rejects = sorted((r["line_no"], r["kind"]) for r in spark.read.parquet(os.path.join(run, "rejects")).collect())
    assert rejects == [(3, "bad_value"), (3, "field_count")]
    run_all(start())
    assert spark.read.parquet(os.path.join(run, "rows")).count() == 3


def test_hourly_stream_counts_each_rating_once(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, result = os.path.join(run, "landing"), os.path.join(run, "result")
    # Made-up titles, credits and ratings for the test.
    titles = spark.createDataFrame(
        [("t1", "movie", "A", "A", False, dt.date(2000, 1, 1), None, 90, None, None)],
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult boolean, "
        "startDate date, endDate date, runtimeMinutes bigint, genres string, lastUpdate timestamp_ntz")
    episodes = spark.createDataFrame([], "tconst string, parentTconst string, seasonNumber bigint, episodeNumber bigint")
    principals = spark.createDataFrame([("t1", 1), ("t1", 2)], "tconst string, ordering bigint")
    weights = eligible_credit_weights(titles, episodes, principals)
    late = [("t1", 5.0, dt.datetime(2005, 1, 1, 10, 1, 0))]
    batches = [[("t1", 7.0, dt.datetime(2020, 1, 1, 10, 0, 0)), ("t1", None, dt.datetime(2020, 1, 1, 10, 2, 0))], late]
    for batch in batches:
        spark.createDataFrame(batch, RATING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RATING_SCHEMA).parquet(landing)
        start_hourly_activity(stream, weights, result, os.path.join(run, "checkpoint")).awaitTermination()
    got = [tuple(r) for r in read_hourly_activity(spark, result).collect()]
    # Hour 10 has minutes 0, 1, 2 with 2, 2 and 0 rated facts: mean 4/3 rounds to 1.
    assert got == [(10, 1.0)]


def test_hot_titles_of_a_stream_are_spread(spark, monkeypatch):
    """Made-up ratings of which one title holds two thirds, in several batches."""
    monkeypatch.setattr(joins, "DEFAULT_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 1)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    rows = [("hot" if i % 3 else f"t{i}", float(i % 11), dt.datetime(2020, 1, 1, i % 24, i % 60)) for i in range(600)]
    weights = spark.createDataFrame([("hot", 3)] + [(f"t{i}", 2) for i in range(0, 600, 6)], "tconst string, p bigint")
    found = []
    for spread in (False, True):
        result = os.path.join(run, f"result-{spread}")
        for part in range(2):
            if not spread:
                spark.createDataFrame(rows[part::2], RATING_SCHEMA).write.mode("append").parquet(landing)
            known = spark.read.schema(RATING_SCHEMA).parquet(landing) if spread else None
            start_hourly_activity(spark.readStream.schema(RATING_SCHEMA).parquet(landing), weights, result,
                                  os.path.join(run, f"checkpoint-{spread}"), known=known).awaitTermination()
        found.append([tuple(r) for r in read_hourly_activity(spark, result).collect()])
    assert joins.hot_keys(known, "tconst", hot_share=0.1, sample_fraction=1.0).collect() == [("hot", 7)]
    facts = {}
    for tconst, _, at in rows:
        weight = 3 if tconst == "hot" else 2 if int(tconst[1:]) % 6 == 0 else 0
        if weight:
            minutes = facts.setdefault(at.hour, {})
            minutes[at.minute] = minutes.get(at.minute, 0) + weight
    means = {hour: sum(minutes.values()) / len(minutes) for hour, minutes in facts.items()}
    assert found[0] == found[1] and {hour for hour, _ in found[0]} == set(means)
    assert all(abs(value - means[hour]) <= 0.5 for hour, value in found[1])
