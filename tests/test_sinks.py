"""Tab-separated sink and staged file reader round trips; table publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cinestar.sources import tsv
from cinestar.sources.catalog import drop_staging, publish, table_exists
from cinestar.sources.layouts import STAGING_TABLES


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_tsv_round_trip(spark):
    # Made-up ratings for the test.
    df = spark.createDataFrame(
        [("tt1", 7.0, dt.datetime(2020, 1, 2, 3, 4, 5)), ("tt2", 7.33, None), ("tt3", None, None)],
        "tconst string, rating double, timestamp timestamp_ntz").repartition(3)
    out = os.path.join(scratch(), "ratings")
    tsv.write_tsv(df, out, compression="gzip")
    back = tsv.read_tsv_folder(spark, out).collect()
    header = [r["line"] for r in back if r["is_header"]]
    data = sorted(r["line"] for r in back if not r["is_header"])
    assert header == ["tconst\trating\ttimestamp"]
    assert data == ["tt1\t7.0\t2020-01-02T03:04:05", "tt2\t7.33\t\\N", "tt3\t\\N\t\\N"]


def test_one_header_however_the_rows_are_partitioned(spark):
    df = spark.range(40).selectExpr("concat('tt', id) AS tconst", "id AS n")
    for frame in (df.coalesce(1), df.orderBy("n").limit(5), df.repartition(4), df.where("n < 0")):
        out = os.path.join(scratch(), "rows")
        tsv.write_tsv(frame, out)
        lines = tsv.read_tsv_folder(spark, out).collect()
        assert [r["line"] for r in lines if r["is_header"]] == ["tconst\tn"]
        assert len(lines) == frame.count() + 1


def test_staged_files_are_numbered_per_file_and_folder(spark):
    df = spark.createDataFrame([(f"tt{i}", float(i), None) for i in range(50)],
                               "tconst string, rating double, timestamp timestamp_ntz").repartition(4)
    stage = scratch()
    tsv.write_tsv(df, os.path.join(stage, "title.ratings.tsv.gz"), compression="gzip")
    folder = tsv.read_staged_files(spark, stage, whole_folders=True)
    numbers = sorted(r["line_no"] for r in folder.collect())
    assert numbers == list(range(1, 52))
    assert folder.where("line_no = 1").collect()[0]["line"] == "tconst\trating\ttimestamp"
    checked = tsv.check_lines(folder, "title_ratings")
    assert checked.where("loaded").count() == 50
    per_file = tsv.read_staged_files(spark, stage)
    assert per_file.where("line_no = 1").count() == per_file.select("file").distinct().count()


def test_publish_replaces_and_cleanup_is_idempotent(spark):
    # A made-up episode row for the test.
    df = spark.createDataFrame([("tt1", "tt0", 1, 2)], "tconst string, parentTconst string, "
                               "seasonNumber bigint, episodeNumber bigint")
    for t in STAGING_TABLES:
        publish(df, "staging", t)
    publish(df, "staging", "title_episode")
    assert spark.table("staging.title_episode").count() == 1
    publish(df, "keep_ns", "other")
    first = sorted(tuple(r) for r in drop_staging(spark).collect())
    second = sorted(tuple(r) for r in drop_staging(spark).collect())
    assert first == second and all(not present for _, present in first)
    assert table_exists(spark, "keep_ns", "other")


def test_staging_load_publishes_rejects_and_reports(spark, sf0001):
    from cinestar.sources.staging import load_all, load_counts
    lines = spark.read.parquet(os.path.join(sf0001, "staged_lines.parquet"))
    counts = {r["table_name"]: tuple(r)[1:] for r in load_counts(load_all(lines, "load_ns")).collect()}
    rejects = {r["table_name"]: r["count"] for r in
               spark.table("load_ns.load_rejects").groupBy("table_name").count().collect()}
    for table, (parsed, loaded, rejected) in counts.items():
        assert parsed == loaded + rejected
        assert rejects.get(table, 0) == rejected
        assert spark.table(f"load_ns.{table}").count() == loaded
    assert spark.table("load_ns.load_report").count() == 7
    load_all(lines, "load_ns")
    assert spark.table("load_ns.title_basics").count() == counts["title_basics"][1]


def test_preparation_counts_what_it_writes(spark, tmp_path):
    from cinestar.plans.prepare_jobs import write_prepared_ratings, write_prepared_titles
    from cinestar.sources.tsv import read_tsv_folder
    # Made-up means: two on the grid, one off it, one missing.
    means = spark.createDataFrame([("t1", 7.0), ("t2", 5.5), ("t3", 7.33), ("t4", None)], "tconst string, averageRating double")
    assert write_prepared_ratings(means, str(tmp_path / "ratings")) == {"titles": 4, "fallbacks": 2}
    titles = spark.createDataFrame([(f"t{i}",) for i in range(3)], "tconst string").selectExpr("tconst", *["CAST(NULL AS STRING)"] * 9)
    assert write_prepared_titles(titles, str(tmp_path / "titles")) == 3
    assert read_tsv_folder(spark, str(tmp_path / "titles")).where("not is_header").count() == 3
