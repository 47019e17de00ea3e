"""Title documents, degrees of separation and download changes on rows made up for the tests."""

from __future__ import annotations

import json
import random
from pathlib import Path

from cinestar.operators.changes import download_changes
from cinestar.operators.documents import title_documents, write_documents
from cinestar.operators.separation import degrees_of_separation
from cinestar.plans import catalogue_jobs
from cinestar.plans.inputs import table
from cinestar.sources.raw import RAW_SCHEMAS


def distances(credits: set[tuple[str, str]]) -> dict[str, int]:
    """Breadth-first search in memory over (tconst, nconst) pairs."""
    titles, people = {}, {}
    for tconst, nconst in credits:
        titles.setdefault(nconst, set()).add(tconst)
        people.setdefault(tconst, set()).add(nconst)
    start = min(titles, key=lambda n: (-len(titles[n]), n))
    found, last = {start: 0}, [start]
    while last:
        near = {n for p in last for t in titles[p] for n in people[t]} - found.keys()
        found |= dict.fromkeys(near, found[last[0]] + 1)
        last = list(near)
    return found


def made_up(spark, name: str, rows: list[tuple]):
    """Rows of a raw table; columns that are not given are null."""
    width = len(RAW_SCHEMAS[name].split(","))
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], RAW_SCHEMAS[name])


def test_distances_match_a_search_in_memory(spark):
    rng = random.Random(2)
    pairs = {(f"t{rng.randrange(30)}", f"n{rng.randrange(50)}") for _ in range(70)}
    pairs |= {(f"chain{i}", f"link{j}") for i in range(4) for j in (i, i + 1)} | {("chain0", "n1"), ("t1", "n1"), ("alone", "nobody")}
    rows = [(t, i, n, "actress" if i % 2 else "actor") for i, (t, n) in enumerate(sorted(pairs))]
    others = [("t1", 1, "nobody", "director"), ("t1", 2, None, "actor"), ("t2", 3, "nobody", "Actor"), ("t3", 4, "nobody", None)]
    credits = made_up(spark, "title_principals", rows + rows[:5] + others)
    names = made_up(spark, "name_basics", [("n1", " One "), ("nobody", "x")])
    found = degrees_of_separation(credits, names).collect()
    expected = distances(pairs)
    assert {r.nconst: r.distance for r in found} == expected and len(found) == len(expected)
    assert max(expected.values()) > 3 and "nobody" not in expected
    assert {r.nconst: r.name for r in found if r.name} == {"n1": " One "}
    assert degrees_of_separation(credits.where("false"), names).collect() == []


def test_distances_over_all_credits(spark, sf001):
    rows = table(spark, sf001, "title_principals").where("category in ('actor', 'actress') and nconst is not null").collect()
    found = catalogue_jobs.degrees_of_separation(spark, sf001).collect()
    assert {r.nconst: r.distance for r in found} == distances({(r.tconst, r.nconst) for r in rows})


def test_documents(spark, tmp_path):
    tables = {
        "title_basics": [("s", "tvSeries", 'A "series"\n', "", False, 2000, None, 50, " Drama,,Comedy,Drama "),
                         ("e", "tvEpisode", "One"), ("x", "short", None)],
        "title_akas": [("s", 1, "a", "us"), ("s", 2, "b", "SK"), ("s", 3, "c", None), ("s", 4, "d", "us")],
        "title_crew": [("s", "n2, n1,n2,", "n3"), ("e", None, None)],
        "title_episode": [("e", "s", 1, 1), ("gone", "s", 1, 2), ("x", "unknown", 1, 1)],
        "title_principals": [("s", None, "n9", "actor"), ("s", 5, "n1", "actor"), ("s", 2, "n3", "actress"), ("s", 1, "n1", "actress"),
                             ("s", 0, "n2", "director"), ("s", 0, None, "actor"), ("s", None, "n8", "actor")],
        "rating_means": [("s", 7.3, 12)],
        "name_basics": [("n1", "Una"), ("n2", "Dua "), ("n3", None)],
    }
    folder = str(tmp_path / "documents")
    frames = [made_up(spark, name, rows) for name, rows in tables.items()]
    got = {r.tconst: r.asDict(recursive=True) for r in write_documents(title_documents(*frames), folder).collect()}
    person = lambda nconst, name=None: {"nconst": nconst, "name": name}
    empty = {"genres": [], "directors": [], "actors": [], "regions": [], "average_rating": None, "votes": None, "series_title": None, "episodes": 0}
    assert got == {
        "s": {"tconst": "s", "title": 'A "series"\n', "genres": ["Drama", "Comedy"], "directors": [person("n2", "Dua "), person("n1", "Una")],
              "actors": [person("n1", "Una"), person("n3"), person("n8"), person("n9")], "regions": ["SK", "us"],
              "average_rating": 7.3, "votes": 12, "series_title": None, "episodes": 2},
        "e": {**empty, "tconst": "e", "title": "One", "series_title": 'A "series"\n'},
        "x": {**empty, "tconst": "x", "title": None},
    }
    lines = [json.loads(line) for part in Path(folder).glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(lines, key=str) == sorted(got.values(), key=str)


def test_changes_of_a_download(spark):
    titles = made_up(spark, "title_basics", [
        ("t1", "movie", "Old", "Old", False, 2000, None, 90, "Drama"), ("t2", "movie", "Same", "", None, 2001, None, None, None),
        ("t3", "movie", "Kept", "Kept", True, 2002, None, 1, None)])
    people = made_up(spark, "name_basics", [("n1", "Ann", 1950, None, "actor", "t1"), ("n2", "Bo")])
    title = lambda *fields: "\t".join(fields)
    lines = [
        ("title.basics-0-1.tsv.gz", 1, "header"),
        ("title.basics-0-1.tsv.gz", 2, title("t1", "movie", "Middle", "Old", "0", "2000", "\\N", "90", "Drama")),
        ("title.basics-0-2.tsv.gz", 2, title("t1", "movie", "Newer", "Old", "1", "\\N", "1990", "90", "\\N")),
        ("title.basics-0-2.tsv.gz", 3, title("t2", "movie", "Same", "\\N", "\\N", "2001", "\\N", "\\N", "\\N")),
        ("title.basics-0-2.tsv.gz", 4, title("t3", "movie", "Broken", "Kept", "maybe", "2002", "\\N", "1", "\\N")),
        ("title.basics-0-2.tsv.gz", 5, title("t4", "movie", "Added", "Added", "0", "2003", "2001", "1", "\\N")),
        ("title.basics-0-2.tsv.gz", 6, title("\\N", "movie", "No id", "No id", "0", "2003", "\\N", "1", "\\N")),
        ("name.basics-0-1.tsv.gz", 9, title("n1", "ann ", "1950", "2020", "actor", "t1")),
        ("name.basics-0-1.tsv.gz", 10, title("n2", "Bo", "\\N", "\\N", "\\N")),
        ("title.crew-0-1.tsv.gz", 2, title("t1", "n1", "n2")),
    ]
    found = download_changes(spark.createDataFrame(lines, RAW_SCHEMAS["raw_lines"]), {"title_basics": titles, "name_basics": people})
    assert found.columns == ["table_name", "id", "column", "old_value", "new_value"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("title_basics", "t1", "primaryTitle", "Old", "Newer"), ("title_basics", "t1", "isAdult", "false", "true"),
        ("title_basics", "t1", "startYear", "2000", None), ("title_basics", "t1", "endYear", None, "1990"),
        ("title_basics", "t1", "genres", "Drama", None), ("title_basics", "t4", "*", None, None),
        ("name_basics", "n1", "primaryName", "Ann", "ann "), ("name_basics", "n1", "deathYear", None, "2020")], key=str)
