"""Hand-sized star and dashboards: every expected value below is derived by hand.

The titles, people and ratings are made up for the test.  They exercise the
rating x credit fan-out, episodes without a series, NULL age flags, repeated
aliases, namesakes, whole-profession matching and the release-year cut-off.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cinestar.operators import dashboards, star

D = dt.date
T = dt.datetime

TITLES = [
    ("t1", "movie", "Echo", False, D(1899, 5, 1), 100),
    ("t2", "movie", "Echo", None, D(2005, 2, 28), 40),
    ("t3", "tvSeries", "Rieka", False, D(2000, 1, 15), 45),
    ("t4", "tvEpisode", "Pilot", False, D(2000, 1, 15), 45),
    ("t5", "tvEpisode", "Orphan", True, D(2026, 3, 1), 30),
    ("t6", "tvEpisode", "Unlinked", False, D(2001, 1, 1), 30),
    ("t7", "short", "Blink", False, D(1900, 1, 1), 5),
    ("t8", "movie", "No Runtime", False, D(2005, 2, 28), None),
    ("t9", "movie", "No Credits", False, D(2005, 2, 28), 90),
]
CREDITS = {"t1": 2, "t2": 1, "t3": 1, "t4": 3, "t5": 1, "t6": 1, "t7": 1, "t8": 1, "t9": 0}
LATE = T(2022, 12, 31, 12, 0, 0)
RATINGS = [
    ("t1", 8.0, T(2020, 1, 1, 10, 0, 0)), ("t1", 6.0, T(2020, 1, 1, 10, 0, 30)),
    ("t2", 1.0, T(2020, 1, 2, 10, 5, 0)), ("t3", 9.0, T(2020, 1, 2, 23, 59, 59)),
    ("t4", 7.0, T(2020, 1, 2, 23, 59, 59)), ("t5", 4.0, T(2021, 6, 30, 0, 0, 0)),
    ("t6", 10.0, LATE), ("t7", 10.0, LATE), ("t8", 10.0, LATE), ("t9", 10.0, LATE),
]
EPISODES = [("t4", "t3", 1, 12), ("t5", "t99", None, 3)]
AKAS = [("t3", 1, "Rieka", "SK"), ("t3", 2, "Rieka", "SK"), ("t3", 3, "River", "US"),
        ("t7", 1, "Blink", "SK")]
GENRES = {"t1": "Drama,History", "t2": "Drama", "t3": "Comedy"}
PEOPLE = [("n1", "Ada", "actress", "t1, t2,t1"), ("n2", "Bo", "actor,director", "t1"),
          ("n3", "Bo", "casting_director", "t2,t7"), ("n4", "Cy", "actor", None)]


@pytest.fixture(scope="module")
def staging(spark):
    titles = spark.createDataFrame(
        [(t, ty, o, o, a, sd, None, rt, GENRES.get(t), None) for t, ty, o, a, sd, rt in TITLES],
        "tconst string, titleType string, primaryTitle string, originalTitle string, "
        "isAdult boolean, startDate date, endDate date, runtimeMinutes bigint, genres string, "
        "lastUpdate timestamp_ntz")
    principals = spark.createDataFrame(
        [(t, i + 1, f"p{i}", "actor", None, None) for t, n in CREDITS.items() for i in range(n)],
        "tconst string, ordering bigint, nconst string, category string, job string, characters string")
    ratings = spark.createDataFrame(RATINGS, "tconst string, rating double, timestamp timestamp_ntz")
    episodes = spark.createDataFrame(
        EPISODES, "tconst string, parentTconst string, seasonNumber bigint, episodeNumber bigint")
    akas = spark.createDataFrame(
        [(t, o, ti, r, None, None, None, None) for t, o, ti, r in AKAS],
        "titleId string, ordering bigint, title string, region string, language string, "
        "types string, attributes string, isOriginalTitle boolean")
    names = spark.createDataFrame(
        [(n, nm, None, None, pr, k) for n, nm, pr, k in PEOPLE],
        "nconst string, primaryName string, birthYear bigint, deathYear bigint, "
        "primaryProfession string, knownForTitles string")
    return star.StagingTables(titles, akas, episodes, ratings, principals, names)


@pytest.fixture(scope="module")
def built(staging):
    return star.build_star(staging)


def test_star_row_counts(built):
    counts = {k: v.count() for k, v in built.items()}
    assert counts == {"dim_postedDate": 4, "dim_postedTime": 6, "dim_titleStartDate": 6,
                      "dim_titles": 7, "dim_akas": 4, "bridge_title_akas": 3, "dim_names": 4,
                      "bridge_title_names": 4, "fact_ratings": 10}


def test_decade_and_century_labels(built):
    rows = {r["year"]: r for r in built["dim_titleStartDate"].collect()}
    assert (rows[1900]["decadeStr"], rows[1900]["centuryStr"]) == ("0s", "20. century")
    assert (rows[2000]["decadeStr"], rows[2000]["centuryStr"]) == ("0s", "21. century")
    assert rows[1899]["monthStr"] == "May"


def test_title_dimension(built):
    rows = {r["tconst"]: r for r in built["dim_titles"].collect()}
    assert set(rows) == {"t1", "t2", "t3", "t4", "t5", "t8", "t9"}
    assert rows["t2"]["rating"] == "PG"
    assert (rows["t4"]["episodeTitle"], rows["t4"]["seriesTitle"]) == ("S1E12", "Rieka")
    assert (rows["t5"]["rating"], rows["t5"]["episodeTitle"], rows["t5"]["seriesTitle"]) == ("18+", None, None)
    assert sorted(r["dim_title_id"] for r in rows.values()) == list(range(1, 8))


def test_fact_fan_out(built):
    titles = built["dim_titles"].select("dim_title_id", "tconst")
    per_title = {r["tconst"]: r["count"] for r in
                 built["fact_ratings"].join(titles, "dim_title_id").groupBy("tconst").count().collect()}
    assert per_title == {"t1": 4, "t2": 1, "t3": 1, "t4": 3, "t5": 1}
    keys = sorted(r[0] for r in built["fact_ratings"].select("fact_rating_id").collect())
    assert keys == list(range(1, 11))


@pytest.fixture(scope="module", params=["staging", "star"])
def inputs(request, staging, built):
    if request.param == "star":
        return dashboards.inputs_from_star(built)
    return dashboards.inputs_from_staging(staging.titles, staging.episodes, staging.ratings,
                                          staging.principals, staging.names, staging.akas)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_avg_rating_by_release_year(inputs):
    assert rows(dashboards.avg_rating_by_release_year(inputs)) == [(7.5, 2000), (7.0, 1899), (1.0, 2005)]


def test_hourly_activity_rounds_half_up(inputs):
    assert rows(dashboards.hourly_activity(inputs)) == [(0, 1.0), (10, 3.0), (23, 4.0)]


def test_top_regional_series_weights_repeated_aliases(inputs):
    assert rows(dashboards.top_regional_series(inputs)) == [("Rieka", 9.0)]


def test_series_by_episode_count_keeps_missing_series(inputs):
    assert rows(dashboards.series_by_episode_count(inputs)) == [("Rieka", 12, 7.0), (None, 3, 4.0)]


def test_most_prolific_actors_whole_profession(inputs):
    assert rows(dashboards.most_prolific_actors(inputs)) == [("n1", "Ada", 5.8, 5)]


def test_longest_movie_mean_within_title(inputs):
    assert rows(dashboards.longest_movie(inputs)) == [("Echo", 88.0, 100)]


def test_top_directors_merge_namesakes(inputs):
    assert rows(dashboards.top_directors(inputs)) == [("Bo", 5.8, 5)]


def test_ratings_by_genre_splits_genres(inputs):
    assert rows(dashboards.ratings_by_genre(inputs)) == [("Drama", 5, 5.8), ("History", 4, 7.0),
                                                         ("Comedy", 1, 9.0)]


def test_ratings_by_release_decade_labels(inputs):
    assert rows(dashboards.ratings_by_release_decade(inputs)) == [
        (19, 90, "90s", "19. century", 4, 7.0), (21, 0, "0s", "21. century", 5, 6.2),
        (21, 20, "20s", "21. century", 1, 4.0)]


def test_ratings_by_posting_quarter(inputs):
    assert rows(dashboards.ratings_by_posting_quarter(inputs)) == [(2020, 1, 9, 6.56), (2021, 2, 1, 4.0)]


def test_ties_break_on_group_key(spark):
    facts = spark.createDataFrame(
        [("a", "movie", "Zeta", None, None, 100, None, 2000, 1, 1, 5.0),
         ("b", "movie", "Alpha", None, None, 100, None, 2000, 1, 1, 5.0)],
        "title_key string, titleType string, originalTitle string, seriesTitle string, "
        "genres string, runtimeMinutes bigint, episodeNumber bigint, release_year bigint, fact_rows bigint, "
        "rated bigint, rating_sum double")
    inputs = dashboards.DashboardInputs(facts, None, None, None)
    assert rows(dashboards.longest_movie(inputs)) == [("Alpha", 100.0, 100)]
