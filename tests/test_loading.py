"""Load rules on hand-written staged lines (all lines are made up for the test)."""

from __future__ import annotations

import pytest

from cinestar.sources.tsv import check_lines, judge_all, load_report, load_report_all, scan_tsv

TAB = "\t"
ACCENTED_255 = "é" * 255
ACCENTED_256 = "é" * 256
BASICS_HEADER = TAB.join(["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                          "startYear", "endYear", "runtimeMinutes", "genres", "lastUpdate"])


def basics(title="Echo", adult="0", start="2000-01-15", runtime="90", last="2020-01-01T10:00:00"):
    return TAB.join(["tt1", "movie", title, title, adult, start, "\\N", runtime, "Drama", last])


CASES = [
    (basics(title=ACCENTED_255), True, None, None),
    (basics(title=ACCENTED_256), False, "too_long", "primaryTitle"),
    (basics() + TAB + "extra", False, "field_count", None),
    (TAB.join(basics().split(TAB)[:-1]), False, "field_count", None),
    ("", False, "field_count", None),
    (basics(adult="1"), True, None, None),
    (basics(adult="TRUE"), True, None, None),
    (basics(adult="maybe"), False, "bad_value", "isAdult"),
    (basics(start="2019-02-30"), False, "bad_value", "startDate"),
    (basics(start="2019"), False, "bad_value", "startDate"),
    (basics(runtime="7.5"), False, "bad_value", "runtimeMinutes"),
    (basics(runtime=""), True, None, None),
    (basics(last="2020-01-01T10:00:00\r"), False, "bad_value", "lastUpdate"),
    (basics(title='"Unbalanced'), True, None, None),
]


@pytest.fixture(scope="module")
def judged(spark):
    lines = [("title.basics-0.tsv.gz", 1, BASICS_HEADER)]
    lines += [("title.basics-0.tsv.gz", i + 2, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    return {r["line_no"]: r for r in check_lines(df, "title_basics").collect()}, df


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line_verdict(judged, index):
    rows, _ = judged
    line, loaded, kind, column = CASES[index]
    row = rows[index + 2]
    assert (row["loaded"], row["kind"], row["column"]) == (loaded, kind, column)


def test_header_is_skipped_by_position(judged):
    rows, _ = judged
    assert 1 not in rows


def test_values_are_typed_and_verbatim(judged):
    rows, _ = judged
    ok = rows[2]
    assert ok["primaryTitle"] == ACCENTED_255 and ok["isAdult"] is False
    assert ok["endDate"] is None and ok["runtimeMinutes"] == 90
    assert rows[15]["primaryTitle"] == '"Unbalanced'
    assert rows[13]["runtimeMinutes"] is None


def test_single_pass_judge_agrees(judged):
    rows, df = judged
    for r in judge_all(df).collect():
        assert (r["loaded"], r["kind"], r["column"]) == (
            rows[r["line_no"]]["loaded"], rows[r["line_no"]]["kind"], rows[r["line_no"]]["column"])


def test_report_points_at_first_error(judged):
    _, df = judged
    report = load_report(check_lines(df, "title_basics"), df, "title_basics").collect()[0]
    assert report["status"] == "PARTIALLY_LOADED"
    assert (report["rows_parsed"], report["errors_seen"]) == (len(CASES), sum(not c[1] for c in CASES))
    assert report["first_error_line"] == 3
    assert report["first_error_character"] == len("tt1\tmovie\t") + 1
    assert report["first_error_column_name"] == '"TITLE_BASICS"["PRIMARYTITLE":3]'


def test_report_lists_files_without_data_lines(spark):
    df = spark.createDataFrame([("title.crew-1", 1, "h"), ("title.crew-2", 1, "h"), ("title.crew-2", 2, "tt1\t\\N\t\\N")],
                               "file string, line_no bigint, line string")
    got = {r["file"]: (r["status"], r["rows_parsed"], r["errors_seen"], r["first_error_line"])
           for r in load_report_all(df).collect()}
    assert got == {"title.crew-1": ("LOADED", 0, 0, None), "title.crew-2": ("LOADED", 1, 0, None)}


def test_scan_keeps_empty_fields(spark):
    df = spark.createDataFrame([("f", 1, "h"), ("f", 2, "a\t\t\\N"), ("f", 3, "")],
                               "file string, line_no bigint, line string")
    got = {r["line_no"]: r["fields"] for r in scan_tsv(df).collect()}
    assert got == {2: ["a", "", None], 3: [""]}


def test_repeated_keys_all_load(spark):
    line = TAB.join(["tt1", "nm1", "1", "2"])
    df = spark.createDataFrame([("title.episode-0", 1, "h"), ("title.episode-0", 2, line),
                                ("title.episode-0", 3, line)], "file string, line_no bigint, line string")
    assert check_lines(df, "title_episode").where("loaded").count() == 2


def test_headers_can_be_kept_without_a_verdict(spark):
    # Made-up lines: a header, a good line and one with a field too many.
    lines = [("title.ratings.tsv", 1, "tconst\trating\ttimestamp"), ("title.ratings.tsv", 2, "tt1\t7.0\t2020-01-02T03:04:05"),
             ("title.ratings.tsv", 3, "tt1\t7.0\t2020-01-02T03:04:05\tmore")]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    kept = check_lines(df, "title_ratings", headers=True).orderBy("line_no").collect()
    assert [(r.loaded, r.tconst) for r in kept] == [(None, None), (True, "tt1"), (False, None)]
