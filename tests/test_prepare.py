"""Preparation: year filter, imputed dates and times, and the rating expansion laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinestar.operators import prepare

RAW = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult boolean, " \
      "startYear bigint, endYear bigint, runtimeMinutes bigint, genres string"


def raw_titles(spark, years):
    # Made-up titles for the test.
    return spark.createDataFrame(
        [(f"tt{i}", "movie", "T", "T", False, s, e, 90, None) for i, (s, e) in enumerate(years)], RAW)


def test_year_filter(spark):
    kept = prepare.filter_valid_years(raw_titles(spark, [(None, 2000), (2000, 1999), (2000, None), (2000, 2000)]))
    assert sorted(r["tconst"] for r in kept.collect()) == ["tt2", "tt3"]


@pytest.mark.parametrize("start,end,lo,hi", [(1985, 1990, 1990, 2014), (2020, None, 2020, 2024),
                                             (2027, None, 2024, 2027)])
def test_last_update_window(spark, start, end, lo, hi):
    # Made-up titles for the test.
    titles = spark.createDataFrame(
        [(f"tt{i}", "movie", "T", "T", False, start, end, 90, None) for i in range(300)], RAW)
    if end is not None and end < start:
        pytest.skip("dropped by the year filter")
    years = {r["lastUpdate"].year for r in prepare.enrich_titles(titles).collect()}
    assert min(years) >= lo and max(years) <= hi and len(years) > 1


def test_dates_fall_in_their_years(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "title_basics.parquet"))
    out = prepare.enrich_titles(titles)
    bad = out.join(titles.select("tconst", "startYear", "endYear"), "tconst").where(
        (F.year("startDate") != F.col("startYear"))
        | (F.col("endYear").isNotNull() & (F.year("endDate") != F.col("endYear")))
        | ((F.month("startDate") == 2) & (F.dayofmonth("startDate") > 28))
        | (F.hour("lastUpdate") > 23))
    assert bad.count() == 0


def test_draws_ignore_partitioning(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "title_basics.parquet"))
    a = prepare.enrich_titles(titles)
    b = prepare.enrich_titles(titles.repartition(7, "genres"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def means(spark, values):
    # Made-up mean ratings for the test.
    return spark.createDataFrame([(f"tt{i}", v, 10) for i, v in enumerate(values)],
                                 "tconst string, averageRating double, numVotes bigint")


@pytest.mark.parametrize("mean,allowed", [(7.3, {10}), (7.5, {6, 8, 10}), (7.4, {5, 10}),
                                          (10.0, {5, 6, 7, 8, 9, 10}), (0.0, {5, 6, 7, 8, 9, 10}),
                                          (7.33, {1}), (None, {1}), (11.0, {1})])
def test_rating_counts(spark, mean, allowed):
    out = prepare.expand_ratings(means(spark, [mean] * 40))
    counts = {r["count"] for r in out.groupBy("tconst").count().collect()}
    assert counts <= allowed


def test_expansion_laws_on_table(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "rating_means.parquet"))
    out = prepare.expand_ratings(m)
    per = out.groupBy("tconst").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                                    F.min("rating").alias("lo"), F.max("rating").alias("hi"),
                                    F.min(F.year("timestamp")).alias("y0"),
                                    F.max(F.year("timestamp")).alias("y1"))
    joined = per.join(m.withColumn("_t", prepare.mean_in_tenths(F.col("averageRating"))), "tconst")
    grid = joined.where(F.col("_t").isNotNull())
    assert grid.where((F.col("n") < 5) | (F.col("n") > 10) | (F.col("lo") < 0) | (F.col("hi") > 10)
                      | (F.col("s") * 10 != F.col("_t") * F.col("n"))
                      | (F.col("y0") < 2014) | (F.col("y1") > 2024)).count() == 0
    assert out.where(F.col("rating") != F.floor("rating")).join(grid.select("tconst"), "tconst").count() == 0
    off = joined.where(F.col("_t").isNull())
    assert off.where((F.col("n") != 1) | ~F.col("s").eqNullSafe(F.col("averageRating"))).count() == 0


def test_prep_counts(spark):
    t = raw_titles(spark, [(None, 2000), (2000, 1999), (2000, None)])
    rows = {r["step"]: tuple(r)[1:] for r in prepare.prep_counts(t, means(spark, [7.3, 7.33, None])).collect()}
    assert rows == {"titles": (3, 1, 0), "ratings": (3, 3, 2)}


def test_time_of_day_shape(spark):
    out = prepare.impute_time_of_day(means(spark, [1.0] * 50)).collect()
    assert all(len(r["time_of_day"]) == 8 and r["time_of_day"] < "24" for r in out)
    assert dt.datetime.strptime(out[0]["time_of_day"], "%H:%M:%S")
