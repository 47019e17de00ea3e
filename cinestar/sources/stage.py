"""Stage listing: the staged files with size, checksum and line count.

Each file is read whole by the ``binaryFile`` source, so the listing is one
task per file (an MD5 is sequential over a file's bytes anyway); files are
listed in parallel.  Files over 2 GB, the limit of a single binary record, are
listed without checksum and lines.  With ``checksum=False`` sizes come from the
file listing and line counts from a parallel text scan; empty files are then left out.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LARGEST_RECORD = 2**31 - 1024


def _empty_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Rows for files without a byte, which Spark lists but never reads."""
    listed = spark.createDataFrame([(unquote(urlsplit(f).path),) for f in files.inputFiles()], "place string")
    read = files.select(F.regexp_replace("path", "^[A-Za-z0-9+.-]+:(//[^/]*)?", "").alias("place"))
    return listed.join(read, "place", "left_anti").select(
        F.element_at(F.split("place", "/"), -1), F.lit(0).cast("long"), F.md5(F.lit("")), F.lit(0).cast("long"))


def stage_manifest(spark: SparkSession, stage_dir: str, checksum: bool = True) -> DataFrame:
    """One row per file under ``stage_dir``: name, size, md5, lines.

    ``name`` is the file name, ``size`` its length in bytes, ``md5`` the
    lower-case hex MD5 of its bytes (NULL without ``checksum``) and ``lines``
    the number of line feeds it holds.
    """
    if checksum:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_dir)
        name, size = F.element_at(F.split(F.col("path"), "/"), -1).alias("name"), F.col("length").cast("long").alias("size")
        text = F.decode(F.col("content"), "UTF-8")
        read = files.where(F.col("length") <= LARGEST_RECORD).select(
            name, size, F.md5(F.col("content")).alias("md5"),
            (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long").alias("lines"))
        larger = files.where(F.col("length") > LARGEST_RECORD).select(
            name, size, F.lit(None).cast("string").alias("md5"), F.lit(None).cast("long").alias("lines"))
        return read.union(larger).union(_empty_files(spark, files))
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(stage_dir)
    return lines.groupBy(
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_size").cast("long").alias("size"),
    ).agg(F.count(F.lit(1)).alias("lines")).select(
        "name", "size", F.lit(None).cast("string").alias("md5"), "lines")
