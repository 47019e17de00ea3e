"""Downloaded files: every line is accounted for, and the title dimension keeps its keys.  All lines are made up."""

from __future__ import annotations

import gzip
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from cinestar.operators.star import dim_titles
from cinestar.operators.prepare import enrich_titles
from cinestar.plans.refresh_jobs import apply_title_download, download_refresh
from cinestar.sources.downloads import judge_download, report_downloads

TITLE = "tt1\tmovie\tA\tA\t0\t{}\t{}\t90\tDrama"
OUTCOMES = [
    (TITLE.format(1999, r"\N"), "loaded"),
    ("  " + TITLE.format(1999, 2001) + " \t ", "loaded"),
    (TITLE.format(r"\N", 2001), "dropped"),
    (TITLE.format("", "soon"), "dropped"),
    (TITLE.format(1999, 1998), "dropped"),
    (TITLE.format("7.5", r"\N"), "rejected"),
    (TITLE.format(1999, "soon"), "rejected"),
    (TITLE.format(1999, 12345), "rejected"),
    (TITLE.format(1999, r"\N") + "\tmore", "rejected"),
    ("x" * 16 + TITLE.format(1999, 1998), "dropped"),
    ("x" * 16 + TITLE.format(1999, r"\N"), "rejected"),
    ("", "rejected"),
]


def as_lines(spark, file: str, texts: list[str]):
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(["header", *texts], 1)], "file string, line_no long, line string")


def test_outcome_of_title_lines(spark):
    judged = judge_download(as_lines(spark, "title.basics-0.tsv", [t for t, _ in OUTCOMES]), "title_basics")
    assert [r.outcome for r in judged.orderBy("line_no").collect()] == [o for _, o in OUTCOMES]


def test_report_points_into_the_line_as_downloaded(spark):
    files = {
        "title.basics-0": [TITLE.format(1999, "soon"), TITLE.format(1999, 1998), "  " + TITLE.format("7.5", r"\N").replace("\t0\t", "\tmaybe\t")],
        "title.basics-1": [" " + TITLE.format(12345, r"\N"), TITLE.format(1999, r"\N")], "title.basics-2": [TITLE.format(r"\N", 1)],
        "title.ratings-0": ["\ttt1\tgood\t3", "tt1\t7.0\t12"], "title.crew-0": [], "name.basics-0": ["nm1"],
    }
    lines = reduce(DataFrame.union, (as_lines(spark, name, texts) for name, texts in files.items()))
    got = {r.file: (r.status, r.rows_parsed, r.errors_seen, r.first_error_line, r.first_error_character, r.first_error_column_name)
           for r in report_downloads(lines).collect()}
    # The id, type and two titles of TITLE take 14 characters with their tabs; "0" and its tab two more.
    assert got == {
        "title.basics-0": ("LOAD_FAILED", 2, 2, 2, 22, '"TITLE_BASICS"["ENDDATE":7]'),
        "title.basics-1": ("PARTIALLY_LOADED", 2, 1, 2, 18, '"TITLE_BASICS"["STARTDATE":6]'),
        "title.basics-2": ("LOADED", 0, 0, None, None, None),
        "title.ratings-0": ("PARTIALLY_LOADED", 2, 1, 2, 6, '"TITLE_RATINGS"["RATING":2]'),
        "title.crew-0": ("LOADED", 0, 0, None, None, None), "name.basics-0": ("LOAD_FAILED", 1, 1, 2, None, None)}


def test_refresh_from_a_folder_of_gzip_files(spark, tmp_path):
    files = {
        "title.basics-0.tsv.gz": [t for t, _ in OUTCOMES],
        "title.basics-1.tsv.gz": [],
        "title.ratings-0.tsv.gz": ["tt1\t7.0\t12", "tt1\t\\N\t5", "tt1\t7.0\t", "tt1\tgood\t3"],
        "title.principals-0.tsv.gz": ["tt1\t1\tnm1\tactor\t\\N\t\\N"],
        "name.basics-0.tsv.gz": ["nm1\tB\t1950\t\\N\tactor\ttt1"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes(gzip.compress("".join(t + "\n" for t in ["header", *texts]).encode()))
    found = {r.file: tuple(r)[1:] for r in download_refresh(spark, str(tmp_path)).collect()}
    assert found == {"title.basics-0.tsv.gz": (12, 4, 6, 2), "title.basics-1.tsv.gz": (0, 0, 0, 0),
                     "title.ratings-0.tsv.gz": (4, 0, 2, 2), "title.principals-0.tsv.gz": (1, 0, 0, 1),
                     "name.basics-0.tsv.gz": (1, 0, 0, 1)}
    assert spark.table("star.dim_titles").count() == 2
    assert not spark.catalog.tableExists("staging.title_basics")
    assert {p.name for p in tmp_path.iterdir()} == set(files)


@pytest.fixture()
def old_rows(spark):
    titles = spark.createDataFrame(
        [("tt2", "tvSeries", "Old name", 2000), ("tt4", "tvEpisode", "Pilot", 2000), ("tt6", "movie", "Same", 2001), ("tt7", "short", "S", 2001)],
        "tconst string, titleType string, originalTitle string, startYear long").selectExpr(
        "tconst", "titleType", "originalTitle as primaryTitle", "originalTitle", "false as isAdult", "startYear",
        "cast(null as long) as endYear", "60L as runtimeMinutes", "'Drama' as genres")
    episodes = spark.createDataFrame([("tt4", "tt2", 1, 1)], "tconst string, parentTconst string, seasonNumber long, episodeNumber long")
    return titles, episodes


def test_title_update_keeps_keys(spark, old_rows):
    titles, episodes = old_rows
    row = "{}\t{}\t{}\t{}\t0\t2000\t\\N\t60\tDrama"
    lines = as_lines(spark, "title.basics-1.tsv", [
        row.format("tt2", "tvSeries", "x", "Older line"), row.format("tt2", "tvSeries", "x", "New name"),
        row.format("tt1", "movie", "x", "First"), row.format("tt0", "short", "x", "Not in the dimension"),
    ]).union(as_lines(spark, "title.basics-0.tsv", [row.format("tt2", "tvSeries", "x", "Older file")] * 5)
             ).union(as_lines(spark, "title.episode-0.tsv", ["tt4\ttt2\t1\t2"]))
    published = dim_titles(enrich_titles(titles), episodes)
    updated = apply_title_download(published, titles, episodes, lines)
    found = {r.tconst: (r.dim_title_id, r.originalTitle, r.episodeTitle, r.seriesTitle, r.change) for r in updated.collect()}
    assert found == {"tt2": (1, "New name", None, None, "changed"), "tt4": (2, "Pilot", "S1E2", "New name", "changed"),
                     "tt6": (3, "Same", None, None, "same"), "tt1": (4, "First", None, None, "new")}
    again = apply_title_download(updated.drop("change"), titles, episodes, lines)
    assert {tuple(r) for r in again.collect()} == {(*tuple(r)[:-1], "same") for r in updated.collect()}
