"""Publishing results as catalog tables, and dropping staging tables.

Tables are Parquet folders registered in the session catalog under a
namespace (``staging``, ``star``, ``dashboards``).  ``publish`` replaces a
table whole: it writes the rows into a new version folder and only then
points the table at it, so a rerun never appends a second copy, a failed or
interrupted write leaves the previous version in place, and no existing
data is deleted.  Dropping a table removes the catalog entry only.  Old
version folders stay until an operator removes them.

Tables that belong together are published by ``publish_together``.  Each of them
is a view that reads its versions named in one small table, ``live_versions``, so
replacing that table switches all of them in one step: a reader, or a run that
stops halfway, never meets a mixture of old and new tables.  Appended rows form
a further version beside the earlier ones.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinestar.session import checkpoint_dir
from cinestar.sources.layouts import STAGING_TABLES


def _quoted(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def table_location(spark: SparkSession, namespace: str, name: str,
                   base_dir: str | None = None) -> str:
    """Folder holding the versions of a published table: ``<base>/<namespace>.db/<name>``.

    ``base_dir`` defaults to the session's warehouse folder.
    """
    base = base_dir or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{namespace}.db/{name}"


def new_version(spark: SparkSession, namespace: str, name: str,
                base_dir: str | None = None) -> str:
    """A new, unused version folder for table ``namespace.name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_location(spark, namespace, name, base_dir)}/v{stamp}-{uuid.uuid4().hex[:12]}"


def register(spark: SparkSession, namespace: str, name: str, location: str, schema: StructType | None = None) -> DataFrame:
    """Point table ``namespace.name`` at the Parquet folder ``location``.

    A table whose columns stay the same is never missing: only its location
    changes.  With ``schema``, the table shows only these of the files' columns.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    if table_exists(spark, namespace, name):
        partitioned = any(c.isPartition for c in spark.catalog.listColumns(f"{namespace}.{name}"))
        if not partitioned and spark.table(_quoted(namespace, name)).schema == (schema or spark.read.parquet(location).schema):
            place = location.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {_quoted(namespace, name)} SET LOCATION '{place}'")
            spark.catalog.refreshTable(f"{namespace}.{name}")
            return spark.table(_quoted(namespace, name))
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(namespace, name)}")
    spark.catalog.createTable(f"{namespace}.{name}", path=location, source="parquet", schema=schema)
    if any(c.isPartition for c in spark.catalog.listColumns(f"{namespace}.{name}")):
        spark.catalog.recoverPartitions(f"{namespace}.{name}")
    return spark.table(_quoted(namespace, name))


def write_version(df: DataFrame, namespace: str, name: str, base_dir: str | None = None) -> str:
    """Write ``df`` as a new version of ``namespace.name`` that isn't live yet; returns its folder."""
    location = new_version(df.sparkSession, namespace, name, base_dir)
    df.write.mode("errorifexists").parquet(location)
    return location


def publish(df: DataFrame, namespace: str, name: str, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` as table ``namespace.name``, creating the namespace if missing.

    The rows go to a new version folder; the table is re-pointed only after
    the write succeeded.  Returns the published table.
    """
    return register(df.sparkSession, namespace, name, write_version(df, namespace, name, base_dir))


LIVE = "live_versions"


def live_versions(spark: SparkSession, namespace: str) -> dict[str, list[str]]:
    """Versions that make up each table published by ``publish_together`` (one short row per table)."""
    if not table_exists(spark, namespace, LIVE):
        return {}
    return {r["table_name"]: list(r["versions"]) for r in spark.table(_quoted(namespace, LIVE)).collect()}


def _versioned_view(spark: SparkSession, namespace: str, name: str, folder: str) -> str:
    """Make sure that ``name`` is a view of its live versions; returns the table that holds all versions."""
    versions = _quoted(f"{namespace}_versions", name)
    columns = ", ".join(f"`{c}`" for c in spark.read.parquet(folder).columns)
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
    if table_exists(spark, f"{namespace}_versions", name):
        known = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(versions).schema if f.name != "version")
        if known == layout:
            return versions
        spark.sql(f"DROP TABLE {versions}")
    place = f"{table_location(spark, namespace, name)}/versions".replace("'", "\\'")
    spark.sql(f"CREATE TABLE {versions} ({layout}, version string) USING parquet PARTITIONED BY (version) LOCATION '{place}'")
    if table_exists(spark, namespace, name) and spark.catalog.getTable(f"{namespace}.{name}").tableType != "VIEW":
        drop_tables(spark, namespace, [name])
    spark.sql(f"""CREATE OR REPLACE VIEW {_quoted(namespace, name)} AS SELECT {columns} FROM {versions}
                  WHERE array_contains((SELECT versions FROM {_quoted(namespace, LIVE)} WHERE table_name = '{name}'), version)""")
    return versions


def publish_together(spark: SparkSession, namespace: str, written: dict[str, str], append: bool = False) -> dict[str, DataFrame]:
    """Make the ``written`` versions (folders of ``write_version``) of several tables live in one step.

    Tables of the namespace that aren't named keep their versions.  With ``append`` the new
    versions stand beside the live ones instead of replacing them.
    """
    for name in (namespace, f"{namespace}_versions"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
    live = live_versions(spark, namespace)
    pointer = lambda: publish(spark.createDataFrame(list(live.items()), "table_name string, versions array<string>").coalesce(1),
                              namespace, LIVE)
    if not live:
        pointer()
    for name, folder in written.items():
        version, place = folder.rsplit("/", 1)[-1], folder.replace("'", "\\'")
        table = _versioned_view(spark, namespace, name, folder)
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (version = '{version}') LOCATION '{place}'")
        live[name] = [*(live.get(name, []) if append else []), version]
    pointer()
    return {name: spark.table(_quoted(namespace, name)) for name in written}


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"`{namespace}`.`{name}`")


def drop_tables(spark: SparkSession, namespace: str, names: list[str]) -> None:
    """Drop the named tables of ``namespace``; missing ones are skipped."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(namespace, name)}")


def drop_staging(spark: SparkSession, namespace: str = "staging") -> DataFrame:
    """Drop the seven staging tables; return ``table_name, present`` after the drop."""
    drop_tables(spark, namespace, STAGING_TABLES)
    rows = [(t, table_exists(spark, namespace, t)) for t in STAGING_TABLES]
    return spark.createDataFrame(rows, "table_name string, present boolean")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for intermediate files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/work/{label}-{uuid.uuid4().hex}"
