"""What a newer download changes about known rows, value by value, before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import stored
from cinestar.operators.title_update import newest_rows
from cinestar.sources.downloads import judge_download
from cinestar.sources.layouts import DOWNLOAD_LAYOUTS
from cinestar.sources.tsv import lines_of_table

NEW_ROW = "*"
CHANGES = "table_name string, id string, `column` string, old_value string, new_value string"


def downloaded_rows(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of the downloaded lines of ``table`` that keep the load rules, with ``file`` and ``line_no``.

    Titles stay without a start year, and with years in the wrong order; years that no date can have are errors.
    The lines are judged once into stored rows, so that filters on the result don't judge them again.
    """
    names = [field.name for field in DOWNLOAD_LAYOUTS[table]]
    judged = judge_download(lines_of_table(lines, table), table).select("loaded", "file", "line_no", *names)
    rows = stored(judged).where("loaded").drop("loaded")
    for year in {"startYear", "endYear"}.intersection(names):
        rows = rows.where(F.col(year).isNull() | F.col(year).between(0, 9999))
    return rows


def changed_values(known: DataFrame, newer: DataFrame, table: str) -> DataFrame:
    """Columns in which ``newer`` rows differ from the ``known`` rows of the same id, with both values as text.

    The first column of ``known`` is the id.  Each frame has one row per id.  Empty text counts as null.
    A row that is new altogether gives one change, with column ``*`` and no values.
    """
    key, *columns = known.columns
    value = lambda side, name: F.nullif(F.col(f"{side}.{name}").cast("string"), F.lit(""))
    both = newer.alias("new").join(known.withColumn("_known", F.lit(True)).alias("old"), key, "left")
    change = lambda name, old, new: F.struct(F.lit(name).alias("column"), old.alias("old_value"), new.alias("new_value"))
    nothing = F.lit(None).cast("string")
    compared = F.array(*(F.when(~value("old", c).eqNullSafe(value("new", c)), change(c, value("old", c), value("new", c)))
                         for c in columns))
    found = F.when(F.col("_known"), F.array_compact(compared)).otherwise(F.array(change(NEW_ROW, nothing, nothing)))
    return both.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.inline(found))


def download_changes(lines: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Changes that the downloaded ``lines`` bring to the ``known`` tables.

    Of several lines for one id, the last one in the last file holds.
    """
    found = lines.sparkSession.createDataFrame([], CHANGES)
    for table, rows in known.items():
        newer = newest_rows(downloaded_rows(lines, table), rows.columns[0])
        found = found.unionByName(changed_values(rows, newer, table))
    return found
