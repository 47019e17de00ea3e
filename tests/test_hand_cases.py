"""Every column of loads, dimensions, bridges and audits, worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from cinestar.operators import audits, dashboards, star
from cinestar.sources.stage import stage_manifest
from cinestar.sources.tsv import accepted_rows, check_lines

NULL = r"\N"
# Per table: lines, and the rows that load.
LOADS = {
    "title_akas": (["tt1\t2\tL'été \tFR\tfr\timdbDisplay\tdub \x02 x\t0", f"tt1\t\t{NULL}\t{NULL}\t\t{NULL}\t{NULL}\tTrue",
                    "tt1\t1.0\tA\tUS\ten\t\t\t1", "tt1\t1\tA\tUS\ten\t\t"],
                   [("tt1", 2, "L'été ", "FR", "fr", "imdbDisplay", "dub \x02 x", False), ("tt1", None, None, None, None, None, None, True)]),
    "title_crew": (["tt1\tnm1,nm2\t" + "nm3," * 500, f"tt2\t{NULL}\t", "x" * 16 + "\ta\tb", "tt3\tnm1"],
                   [("tt1", "nm1,nm2", "nm3," * 500), ("tt2", None, None)]),
    "title_principals": (['tt1\t10\tnm1\tactor\t\\N\t["Self \\"x"]', 'tt1\t+2\tnm2\tself\tjob\t"open', "tt1\tone\tnm1\tactor\t\t", "tt1\t1\tnm1\t" + "c" * 41 + "\t\t"],
                         [("tt1", 10, "nm1", "actor", None, '["Self \\"x"]'), ("tt1", 2, "nm2", "self", "job", '"open')]),
    "name_basics": (["nm1\tAda \t1950\t\\N\tactor,director\ttt1, tt2", "nm2\tBo\t\t2001\t\t", "nm3\tCy\t1950?\t\t\t", ""],
                    [("nm1", "Ada ", 1950, None, "actor,director", "tt1, tt2"), ("nm2", "Bo", None, 2001, None, None)]),
}


@pytest.mark.parametrize("table", LOADS)
def test_loaded_columns(spark, table):
    lines, expected = LOADS[table]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(["header", *lines], 1)], "file string, line_no long, line string")
    assert sorted((tuple(r) for r in accepted_rows(check_lines(df, table), table).collect()), key=str) == sorted(expected, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r))


@pytest.fixture(scope="module")
def ratings(spark):
    stamps = [dt.datetime(2020, 12, 31, 23, 59, 59), dt.datetime(2020, 2, 29, 0, 0, 1), dt.datetime(2020, 2, 29, 23, 59, 59), None]
    return spark.createDataFrame([("t1", 5.0, s) for s in stamps], "tconst string, rating double, timestamp timestamp_ntz")


def test_posted_dates_and_times(ratings):
    assert rows(star.dim_posted_date(ratings)) == [
        (1, dt.date(2020, 2, 29), 29, 2, 2020, 1, "Feb"), (2, dt.date(2020, 12, 31), 31, 12, 2020, 4, "Dec"), (3, *[None] * 6)]
    assert rows(star.dim_posted_time(ratings)) == [(1, "00:00:01", 0, 0), (2, "23:59:59", 23, 59), (3, None, None, None)]


def test_aliases_and_people(spark):
    akas = spark.createDataFrame([("t2", 1, "B", "US", "en", None), ("t1", 2, "A", None, None, "x"), ("t1", 1, "Z", "SK", None, None),
                                  ("t1", 2, "A", None, None, "x"), ("t9", 1, "Q", None, None, None)],
                                 "titleId string, ordering long, title string, region string, language string, types string")
    aliases = star.dim_akas(akas)
    assert rows(aliases) == [(1, "t1", "Z", "SK", None, None), (2, "t1", "A", None, None, "x"), (3, "t1", "A", None, None, "x"),
                             (4, "t2", "B", "US", "en", None), (5, "t9", "Q", None, None, None)]
    titles = spark.createDataFrame([(1, "t1"), (2, "t2"), (3, "t3")], "dim_title_id long, tconst string")
    assert rows(star.bridge_title_akas(titles, aliases)) == [(1, 1), (1, 2), (1, 3), (2, 4)]
    names = spark.createDataFrame([("n2", "Bo", 1950, None, "actor", "t1"), ("n1", "Ada ", None, 2001, None, None)],
                                  "nconst string, primaryName string, birthYear long, deathYear long, primaryProfession string, knownForTitles string")
    assert rows(star.dim_names(names)) == [(1, "n1", "Ada ", None, "2001", None), (2, "n2", "Bo", "1950", None, "actor")]


def test_stage_manifest(spark, tmp_path):
    files = {"a.tsv": "head\nélan\n".encode(), "b.tsv": b"", "sub/c.tsv": b"no end"}
    (tmp_path / "sub").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [(n.split("/")[-1], len(c), hashlib.md5(c).hexdigest(), c.count(b"\n")) for n, c in files.items()]
    assert rows(stage_manifest(spark, str(tmp_path))) == expected


def test_key_reference_and_fanout_audits(spark):
    make = spark.createDataFrame
    titles, children = make([("t1",), ("t1",), ("t2",), (None,)], "tconst string"), make([("t1",), ("t1",), ("t8",), ("t8",), (None,)], "tconst string")
    assert rows(audits.key_profile(titles, "titles", "tconst")) == [("titles", "tconst", 4, 2, 1, 1)]
    assert rows(audits.reference_profile(children, "c", "tconst", titles, "p", "tconst")) == [("c", "tconst", "p", "tconst", 5, 1, 2, 1)]
    stamp = dt.datetime(2020, 1, 1)
    rated = make([("t1", stamp), ("t1", stamp), ("t1", None), ("t8", stamp)], "tconst string, timestamp timestamp_ntz")
    assert rows(audits.rated_titles_without_credits(rated, titles)) == [("t8", 1)]
    assert rows(audits.fact_fanout(make([("t1", 3), ("t2", 1)], "tconst string, p long"), rated)) == [("t1", 2, 3, 6)]


def test_crews_and_regions(spark):
    make = spark.createDataFrame
    crews = make([("t1", "n1, n1,n2", None), ("t2", "n1", "n9"), ("t3", "n1", None)], "tconst string, directors string, writers string")
    rated = make([("t1", 4.0), ("t1", 7.0), ("t2", 8.0), ("t3", None)], "tconst string, rating double")
    names = make([("n1", "Ada"), ("n2", "Bo")], "nconst string, primaryName string")
    assert rows(dashboards.crew_ratings(crews, rated, names)) == [
        ("n1", "director", "Ada", 2, 3, 6.33), ("n2", "director", "Bo", 1, 2, 5.5), ("n9", "writer", None, 1, 1, 8.0)]
    facts = make([("t1", 4, 20.0), ("t2", 1, 9.0)], "title_key string, rated long, rating_sum double")
    aliases = make([("t1", "a", "SK"), ("t1", "b", "SK"), ("t2", "c", "SK"), ("t2", "d", None), ("t2", "e", "sk")],
                   "title_key string, title string, region string")
    assert rows(dashboards.ratings_by_region(dashboards.DashboardInputs(facts, None, None, aliases))) == [("SK", 2, 5, 5.8), ("sk", 1, 1, 9.0)]
