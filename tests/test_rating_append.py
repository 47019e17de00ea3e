"""Ratings appended batch by batch give the facts of a full build, under keys that stay.  Uses one small data folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from cinestar.operators import audits
from cinestar.plans.append_jobs import append_ratings, load_first_ratings, with_ratings
from cinestar.plans.inputs import prepared_staging
from cinestar.plans.star_jobs import fact_ratings

SPACE = "appended_star"


def test_batches_add_up_to_a_full_build(spark, sf0001):
    s = prepared_staging(spark, sf0001)
    late = F.coalesce(F.col("timestamp") >= "2022-01-01", F.lit(False))
    first, second = (with_ratings(s, s.ratings.where(c)) for c in (~late, late))
    load_first_ratings(first, 0, SPACE)
    tables = lambda: {n: spark.table(f"{SPACE}.{n}") for n in ("fact_ratings", "dim_postedDate", "dim_postedTime", "dim_titles",
                                                               "dim_titleStartDate", "dim_akas", "dim_names", "bridge_title_akas", "bridge_title_names")}
    before = {tuple(r) for r in tables()["fact_ratings"].collect()}
    batches = [tuple(r) for r in append_ratings(second, 2022, SPACE).orderBy("batch").collect()]
    assert [tuple(r) for r in append_ratings(second, 2022, SPACE).orderBy("batch").collect()] == batches
    after = [tuple(r) for r in tables()["fact_ratings"].collect()]
    assert before < set(after) and batches[0][1] == len(before) and batches[1][4] == len(after) == batches[0][1] + batches[1][1]
    checks = audits.star_key_check(tables(), audits.expected_fact_rows(s)).collect()
    assert len(checks) == 16 and not any(r.violations for r in checks)
    # Facts without keys that depend on the order of loading, with the date and time that these stand for.
    named = lambda fact, dates, times: fact.join(dates, "dim_postedDate_id").join(times, "dim_postedTime_id").select(
        "date", "time", "rating", "titleRuntimeMinutes", "episodeNumber", "dim_title_id", "dim_titleStartDate_id")
    from cinestar.operators.star import dim_posted_date, dim_posted_time
    full = named(fact_ratings(spark, sf0001), dim_posted_date(s.ratings), dim_posted_time(s.ratings))
    stepwise = named(*(tables()[n] for n in ("fact_ratings", "dim_postedDate", "dim_postedTime")))
    assert full.exceptAll(stepwise).isEmpty() and stepwise.exceptAll(full).isEmpty()


def test_a_batch_needs_no_title_tables(spark, sf0001):
    s = prepared_staging(spark, sf0001)
    late = F.coalesce(F.col("timestamp") >= "2022-01-01", F.lit(False))
    load_first_ratings(with_ratings(s, s.ratings.where(~late)), 0, "lean_star")
    ratings_alone = replace(s, titles=s.titles.limit(0), episodes=s.episodes.limit(0), principals=s.principals.limit(0),
                            ratings=s.ratings.where(late))
    append_ratings(ratings_alone, 2022, "lean_star")
    assert spark.table("lean_star.fact_ratings").count() == fact_ratings(spark, sf0001).count()
