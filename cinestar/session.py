"""Session helpers: table access by folder and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Lineage is cut with reliable checkpoints, which must live on storage every
    executor can reach.  The folder comes from ``spark.checkpoint.dir`` (or a
    folder already set on the context).  Only a ``local`` master, where the
    one machine is the whole cluster, gets a fresh local folder when neither
    is set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="cinestar-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs "
            "that assign dense keys"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Raw tables are read with their declared layout (``sources.raw``).
    """
    from cinestar.sources.raw import RAW_SCHEMAS

    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
