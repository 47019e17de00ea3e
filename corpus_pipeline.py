"""Prepare a text corpus for training: filter, deduplicate, decontaminate, sanitise and tokenise it.

Each stage takes ``(spark, docs, data_dir)``, with ``docs`` as the stage before left it, and returns what it
keeps.  ``data_dir`` holds the tables ``documents``, ``labels`` (to learn toxicity from) and ``benchmark``.
All stages but the last return the columns of ``documents``; the last adds token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm import bpe, decontaminate, jaccard_join, private_data, toxicity
from cinestar.llm.jobs import fold_of, tokenizer
from cinestar.session import checkpoint_dir, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``rejected``; a document without id can't be named there and stays."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the toxicity classifier calls toxic."""
    scores = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), lambda doc_id: fold_of(doc_id, 3) != 1)
    return _without(docs, scores.where(F.col("score") >= toxicity.REJECT))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, jaccard_join.link_documents(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark passage."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.where(F.size("leaks") > 0))


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and the words that give it away."""
    return private_data.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text, and check that its tokens decode to it."""
    found = bpe.encode_and_decode(docs, tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private data", hide_private_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each one's result is stored as Parquet beside the checkpoints and read by the next.

    A stored result is removed once the next stage is written; the last one stays, as the returned table reads it.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if step:
            done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{step - 1}.parquet")
            done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return docs
