"""Loading staged lines into the seven typed staging tables.

``load_all`` loads everything: each line is judged and typed once, by the rules of
its own table alone, and written to the folder of its table and outcome.  The typed tables, the
rejects and the per-file report are then read from these folders.

``load_table`` loads the files of one table alone, and keeps its judged lines
for the duration of the load only; if an executor is lost they are recomputed
from the staged lines, which are never modified.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.sources.catalog import drop_tables, new_version, publish, register
from cinestar.sources.layouts import LAYOUTS, STAGING_TABLES
from cinestar.sources.tsv import (
    accepted_rows, check_lines, lines_of_table, load_report, rejected_lines,
)

REJECTS_TABLE = "load_rejects"
REPORT_TABLE = "load_report"


@dataclass
class TableLoad:
    table_name: str
    rows: DataFrame
    rejects: DataFrame
    report: DataFrame


def load_table(lines: DataFrame, table: str, namespace: str = "staging") -> TableLoad:
    """Load the staged lines of ``table``'s files and publish the typed rows.

    Rejected lines are skipped and counted; the load carries on past them.
    The per-file report is small (one row per file) and is returned as a local frame.
    """
    spark = lines.sparkSession
    own = lines_of_table(lines, table)
    checked = check_lines(own, table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = publish(accepted_rows(checked, table), namespace, table)
        report = spark.createDataFrame(load_report(checked, own, table).collect(), REPORT_SCHEMA)
    finally:
        checked.unpersist()
    return TableLoad(table, rows, rejected_lines(checked).withColumn("table_name", F.lit(table)), report)


REPORT_SCHEMA = ("file string, status string, rows_parsed bigint, rows_loaded bigint, "
                 "errors_seen bigint, first_error string, first_error_line bigint, "
                 "first_error_character bigint, first_error_column_name string")


LOADED, REJECTED, HEADER = "loaded", "rejected", "header"
REJECT_COLUMNS = "file string, line_no bigint, line string, kind string, `column` string, position bigint"
VERDICT_SCHEMA = ("file string, line_no bigint, loaded boolean, kind string, `column` string, position bigint, "
                  "character bigint, table_name string, outcome string")


def load_all(lines: DataFrame, namespace: str = "staging") -> DataFrame:
    """Load all staging tables side by side; publish rejects and per-file reports beside them.

    Each line is judged under the layout of its own table and written once, into a
    folder per table and outcome, and each staging table is registered on its own folder
    with its own columns.  Returns the published report (a row per file, with its
    ``table_name``).
    """
    spark = lines.sparkSession
    folder = new_version(spark, namespace, "loads")
    outcome = F.when(F.col("loaded"), LOADED).when(~F.col("loaded"), REJECTED).otherwise(HEADER)

    def load(table: str) -> None:
        judged = check_lines(lines_of_table(lines, table).select("file", "line_no", "line"), table, headers=True)
        judged.withColumn("line", F.when(~F.col("loaded"), F.col("line"))).withColumn("outcome", outcome).write.partitionBy(
            "outcome").parquet(f"{folder}/table_name={table}")
        schema = judged.select(*(f.name for f in LAYOUTS[table])).schema
        register(spark, namespace, table, f"{folder}/table_name={table}/outcome={LOADED}", schema)

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    with ThreadPoolExecutor(len(STAGING_TABLES)) as pool:
        list(pool.map(load, STAGING_TABLES))
    written = spark.read.schema(VERDICT_SCHEMA).parquet(folder)
    table_of_file = written.select("file", "table_name").distinct()
    report = publish(load_report(written).join(table_of_file, "file"), namespace, REPORT_TABLE)
    drop_tables(spark, namespace, [REJECTS_TABLE])
    place = folder.replace("'", "\\'")
    rejects = f"`{namespace}`.`{REJECTS_TABLE}`"
    spark.sql(f"CREATE TABLE {rejects} ({REJECT_COLUMNS}, table_name string) USING parquet PARTITIONED BY (table_name) LOCATION '{place}'")
    for row in load_counts(report).where("rows_rejected > 0").collect():
        name = row["table_name"]
        spark.sql(f"ALTER TABLE {rejects} ADD PARTITION (table_name = '{name}') LOCATION '{place}/table_name={name}/outcome={REJECTED}'")
    return report


def load_counts(report: DataFrame) -> DataFrame:
    """table_name, rows_parsed, rows_loaded, rows_rejected of all seven staging tables."""
    tables = report.sparkSession.createDataFrame([(t,) for t in STAGING_TABLES], "table_name string")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return tables.join(report, "table_name", "left").groupBy("table_name").agg(
        total("rows_parsed").alias("rows_parsed"), total("rows_loaded").alias("rows_loaded"),
        total("errors_seen").alias("rows_rejected"))


def read_staging(spark: SparkSession, namespace: str = "staging") -> dict[str, DataFrame]:
    return {t: spark.table(f"`{namespace}`.`{t}`") for t in STAGING_TABLES}

