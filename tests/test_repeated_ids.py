"""Star and keys where staged files repeat ids for different rows.  All rows are made up; counts are worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinestar.operators import audits, dashboards, star
from cinestar.operators.joins import HOT_SHARE_CONF, MIN_SAMPLED_ROWS_CONF, SAMPLE_FRACTION_CONF, spread_join
from cinestar.operators.keys import COPIES, with_surrogate_key

DAY, NOON = dt.date(2000, 1, 1), dt.datetime(2020, 5, 1, 12)


@pytest.fixture(scope="module")
def staging(spark):
    make = spark.createDataFrame
    return star.StagingTables(
        titles=make([("t1", "movie", "A", 90, DAY), ("t1", "movie", "B", None, DAY), ("t1", "short", "C", 10, DAY),
                     ("t2", "tvEpisode", "D", 30, DAY), ("t3", "movie", "E", 50, DAY)],
                    "tconst string, titleType string, originalTitle string, runtimeMinutes long, startDate date"
                    ).selectExpr("*", "'Drama' AS genres", "false AS isAdult"),
        episodes=make([("t2", "t1", 1, 1), ("t2", None, 2, 5)],
                      "tconst string, parentTconst string, seasonNumber long, episodeNumber long"),
        akas=make([("t1", 1, "A", None, None, None)] * 2,
                  "titleId string, ordering long, title string, region string, language string, types string"),
        ratings=make([("t1", 7.0, NOON), ("t1", 8.0, NOON), ("t1", 1.0, None), ("t2", 9.0, NOON)],
                     "tconst string, rating double, timestamp timestamp_ntz"),
        principals=make([("t1", "n1"), ("t1", "n1"), ("t2", "n1"), ("t3", "n1")], "tconst string, nconst string"),
        names=make([("n1", "X", "t1"), ("n1", "Y", "t2, t1"), ("n2", "Z", None)],
                   "nconst string, primaryName string, knownForTitles string"
                   ).selectExpr("*", "1950L AS birthYear", "NULL AS deathYear", "'actor' AS primaryProfession"))


@pytest.fixture(scope="module", params=["plain", "hot keys"])
def built(request, spark, staging):
    """The star, also with every repeated id treated as a hot key."""
    settings = {HOT_SHARE_CONF: "0.3", SAMPLE_FRACTION_CONF: "1.0", MIN_SAMPLED_ROWS_CONF: "2"} if request.param == "hot keys" else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield star.build_star(staging)
    for key in settings:
        spark.conf.unset(key)


def test_every_match_counts(built, staging):
    # t1 has two dimension rows; t2 has three for the episode row whose series id has three title rows, and one for the other.
    assert Counter(r.tconst for r in built["dim_titles"].collect()) == {"t1": 2, "t2": 4, "t3": 1}
    # Two person rows of n1, each with the titles of both lists.
    assert built["bridge_title_names"].count() == 2 * (2 + 4) == built["bridge_title_names"].distinct().count()
    assert built["bridge_title_akas"].count() == 2 * 2
    facts = built["fact_ratings"].join(built["dim_titles"], "dim_title_id").collect()
    # Ratings x credits x title rows with a runtime x dimension rows x episode rows.
    assert Counter(r.tconst for r in facts) == {"t1": 2 * 2 * 2 * 2, "t2": 1 * 1 * 1 * 4 * 2}
    assert Counter((r.titleRuntimeMinutes, r.seasonNumber, r.episodeNumber) for r in facts) == {
        (90, None, None): 8, (10, None, None): 8, (30, 1, 1): 4, (30, 2, 5): 4}
    checks = {r.check: r.violations for r in audits.star_key_check(built, audits.expected_fact_rows(staging)).collect()}
    assert len(checks) == 16 and not any(checks.values())


def test_dashboards_take_every_match(built):
    inputs = dashboards.inputs_from_star(built)
    # Each dimension row of t2 has a fact per episode row, whatever series it names.
    assert [tuple(r) for r in dashboards.series_by_episode_count(inputs).collect()] == [
        ("A", 5, 9.0), ("B", 5, 9.0), ("C", 5, 9.0), (None, 5, 9.0)]
    assert [tuple(r) for r in dashboards.most_prolific_actors(inputs).collect()] == [("n1", "X", 7.5, 16), ("n1", "Y", 7.5, 16)]


def test_check_counts_each_fault(spark, built, staging):
    """Keys are removed, repeated or changed, and the checks must count exactly those."""
    titles, names, facts = built["dim_titles"], built["dim_names"], built["fact_ratings"]
    lost = facts.where("dim_title_id = 1").count()
    broken = built | {
        "dim_titles": titles.where("dim_title_id <> 1"), "dim_names": names.union(names.where("dim_name_id = 1")),
        "fact_ratings": facts.selectExpr("IF(fact_rating_id = 3, 100000, fact_rating_id) AS fact_rating_id", "dim_title_id",
                                         "IF(fact_rating_id = 5, NULL, dim_postedTime_id) AS dim_postedTime_id",
                                         "dim_postedDate_id", "dim_titleStartDate_id")}
    found = {r.check: r.violations for r in audits.star_key_check(broken, audits.expected_fact_rows(staging)).collect() if r.violations}
    # Six title rows stay with keys 2..7, so 1 is missing; the fourth person row repeats 1 and leaves 4 missing.
    assert found == {"dense:dim_titles": 1, "dense:dim_names": 2, "dense:fact_ratings": 1,
                     "resolves:fact_ratings.dim_title_id": lost, "resolves:fact_ratings.dim_postedTime_id": 1,
                     "resolves:bridge_title_names.dim_title_id": 2, "resolves:bridge_title_akas.dim_title_id": 2}


def test_grid_join_equals_plain_join(spark):
    settings = {HOT_SHARE_CONF: "0.1", SAMPLE_FRACTION_CONF: "1.0", MIN_SAMPLED_ROWS_CONF: "5"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    left = spark.createDataFrame([("a", i) for i in range(60)] + [("b", i) for i in range(40)] + [(None, 1)], "k string, x long")
    right = spark.createDataFrame([("a", i) for i in range(30)] + [("b", 1), ("c", 1), (None, 2)], "k string, y long")
    joined = spread_join(left, right, "k")
    assert joined.columns == ["k", "x", "y"] and joined.count() == 60 * 30 + 40
    assert joined.exceptAll(left.join(right, "k")).count() == 0
    for key in settings:
        spark.conf.unset(key)


def test_keys_do_not_depend_on_the_layout(spark):
    """A stage that runs again on rows in another order gives every row the same keys."""
    rows = [("same", 1)] * 500 + [(f"r{i % 90}", i % 7) for i in range(400)] + [(None, None)]
    df = spark.createDataFrame(rows, "name string, size long")
    first, again = (with_surrogate_key(df.repartition(n, "size").sortWithinPartitions(order), ["name"], "id").collect()
                    for n, order in ((3, "name"), (11, "size")))
    assert sorted(first, key=lambda r: r.id) == sorted(again, key=lambda r: r.id)
    assert sorted(r.id for r in first) == list(range(1, len(rows) + 1))


def test_row_with_more_copies_than_one_part(spark):
    copies = 2 * COPIES + 7
    df = spark.createDataFrame([("a", copies), ("b", 1)], "name string, n long")
    found = with_surrogate_key(df, ["name"], "id", weight="n").groupBy("name").agg(F.max("id"), F.count("id")).collect()
    assert sorted(map(tuple, found)) == [("a", copies, copies), ("b", copies + 1, 1)]
