"""Loading a folder of files as they are downloaded, and accounting for each of their lines.

A download has several files per kind, named ``<kind>-...`` (``title.basics-00000-0.tsv.gz``).  Title files
hold years where staging has dates, and rating files hold one mean per title, so both are prepared on the
way into staging.  Every line after a file's header has one outcome:

- ``dropped``: a title without a start year, or with an end year before it;
- ``rejected``: it breaks a load rule; these lines are kept with the reason;
- ``loaded``: everything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.keys import materialize
from cinestar.operators.prepare import enrich_titles, expand_ratings
from cinestar.sources.catalog import new_version, publish, register
from cinestar.sources.layouts import DOWNLOAD_LAYOUTS, FILE_KINDS, LAYOUTS
from cinestar.sources.staging import REJECTS_TABLE
from cinestar.sources.tsv import BAD_VALUE, FIELD_COUNT, NULL_MARK, check_lines, lines_of_table, load_report, read_staged_files

LOADED, REJECTED, DROPPED = "loaded", "rejected", "dropped"
#: Title and rating files lose white space, tabs included, at both ends of a line.
TRIMMED = ("title_basics", "title_ratings")
_LEADING_BLANKS = r"(?U)\A[\s\x1c-\x1f]+"
_OUTER_BLANKS = _LEADING_BLANKS + r"|[\s\x1c-\x1f]+\z"


def _title_outcome(checked: Column) -> Column:
    """Outcome of a title line; ``checked`` is what the load rules alone say."""
    fields = F.split("line", "\t", -1)
    text = lambda name: F.get(fields, [f.name for f in DOWNLOAD_LAYOUTS["title_basics"]].index(name))
    given = lambda name: F.when(~text(name).isin(NULL_MARK, ""), text(name))
    year = lambda name: F.when(given(name).rlike(r"^[+-]?[0-9]+\z"), given(name).try_cast("long"))
    start, end = year("startYear"), year("endYear")
    unreadable = (start.isNull() | (given("endYear").isNotNull() & end.isNull()))
    return (F.when(F.col("kind") == FIELD_COUNT, REJECTED)
            .when(given("startYear").isNull(), DROPPED)
            .when(unreadable, REJECTED)
            .when(end < start, DROPPED)
            .when(~start.between(0, 9999) | ~F.coalesce(end, start).between(0, 9999), REJECTED)
            .otherwise(checked))


def judge_download(lines: DataFrame, table: str) -> DataFrame:
    """Judge the downloaded lines that feed ``table``.

    The result is that of ``check_lines`` with the download's own columns, and ``outcome``.
    """
    if table in TRIMMED:
        lines = lines.withColumn("line", F.regexp_replace("line", _OUTER_BLANKS, ""))
    checked = F.when(F.col("loaded"), LOADED).otherwise(REJECTED)
    outcome = _title_outcome(checked) if table == "title_basics" else checked
    return check_lines(lines, table, DOWNLOAD_LAYOUTS).withColumn("outcome", outcome)


def loaded_rows(judged: DataFrame, table: str, *extra: str) -> DataFrame:
    """Typed rows of the loaded lines, with the download's columns."""
    return judged.where(F.col("outcome") == LOADED).select(*(f.name for f in DOWNLOAD_LAYOUTS[table]), *extra)


def count_outcomes(judged: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines read, dropped, rejected and loaded per file; a file with only a header has zeros."""
    headers = lines.where("line_no = 1").select("file", F.lit(None).cast("string").alias("outcome"))
    of = lambda outcome: F.count_if(F.col("outcome") == outcome)
    return judged.select("file", "outcome").unionByName(headers).groupBy("file").agg(
        F.count("outcome").alias("rows_read"), of(DROPPED).alias("rows_dropped"),
        of(REJECTED).alias("rows_rejected"), of(LOADED).alias("rows_loaded"))


def report_downloads(lines: DataFrame) -> DataFrame:
    """Per downloaded file: whether it loads, its lines loaded and rejected, and where the first error is.

    ``lines`` are the downloaded lines of all files.  Dropped titles take no part.  The first error is named
    by the staging column that the field feeds, and by its place in the line as downloaded.
    """
    return reduce(DataFrame.unionByName, (_report_table(lines_of_table(lines, t), t) for t in FILE_KINDS.values()))


def _report_table(lines: DataFrame, table: str) -> DataFrame:
    as_downloaded = lines.select("file", "line_no", "line", F.col("line").alias("downloaded"))
    fields = F.split("line", "\t", -1)
    position = F.col("position")
    if table == "title_basics":
        # Years that no date can have pass the load rules, but are rejected as titles.
        outside = lambda at: ~F.coalesce(F.get(fields, F.lit(at - 1)).try_cast("long").between(0, 9999), F.lit(True))
        year = F.when(F.col("kind").eqNullSafe(FIELD_COUNT), None).when(outside(6), 6).when(outside(7), 7)
        position = F.least(position, year.cast("long"))
    judged = judge_download(as_downloaded, table).where(F.col("outcome") != DROPPED).withColumn("position", position)
    blanks = F.length("downloaded") - F.length(F.regexp_replace("downloaded", _LEADING_BLANKS, "")) if table in TRIMMED else F.lit(0)
    before = F.when(position > 1, F.length(F.array_join(F.slice(fields, F.lit(1), (F.col("position") - 1).cast("int")), "\t")) + 1)
    names = F.array(*(F.lit(f.name) for f in LAYOUTS[table]))
    checked = judged.select(
        "file", "line_no", (F.col("outcome") == LOADED).alias("loaded"), F.coalesce("kind", F.lit(BAD_VALUE)).alias("kind"),
        F.get(names, (F.col("position") - 1).cast("int")).alias("column"), "position",
        F.when(F.col("position").isNotNull(), blanks + F.coalesce(before, F.lit(0)) + 1).cast("long").alias("character"))
    return load_report(checked, lines, table)


def load_downloads(spark: SparkSession, folder: str, namespace: str = "staging") -> DataFrame:
    """Load all files of ``folder`` into the seven staging tables; returns ``count_outcomes`` of every file.

    Each file is read once.  Rejected lines form the table ``load_rejects``.
    """
    prepare = {"title_basics": enrich_titles, "title_ratings": expand_ratings}
    rejects = new_version(spark, namespace, REJECTS_TABLE)
    reports = []
    for kind, table in FILE_KINDS.items():
        lines = read_staged_files(spark, folder, names=f"{kind}[-.]*")
        judged = materialize(judge_download(lines, table))
        rows = loaded_rows(judged, table)
        publish(prepare[table](rows) if table in prepare else rows, namespace, table)
        judged.where(F.col("outcome") == REJECTED).select(
            "file", "line_no", "line", F.coalesce("kind", F.lit(BAD_VALUE)).alias("kind"), "column", "position",
        ).write.parquet(f"{rejects}/table_name={table}")
        reports.append(count_outcomes(judged, lines))
    register(spark, namespace, REJECTS_TABLE, rejects)
    return reduce(DataFrame.unionByName, reports)
