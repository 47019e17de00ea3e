"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

A lexicon is learned first: words and word beginnings of 4 to 6 bytes that stand in toxic texts far more
often than in others, by a likelihood-ratio test over labelled documents.  Features are how densely a text
uses the lexicon, how near the listed words stand to a second person, and the rates of capitals, exclamation
and question marks, and of words with letters replaced by digits or symbols.  Lexicon, trees and calibration
see at most ``rows`` labelled documents: two thirds give the lexicon, one of these the trees, and the last the
calibration.  Every document is scored.

Cases: null and empty texts have features of 0 and are scored like all others; without labels of both kinds
to learn from, every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.labelled import labelled_sample
from cinestar.operators.keys import materialize

FEATURES = ["listed_words", "listed_density", "distinct_listed", "near_second_person", "capitals", "marks", "obfuscated"]
#: Second-person words in English, French, German and Spanish.
SECOND_PERSON = {w.encode() for w in ("you your yours u ur tu toi te ton ta tes vous votre vos du dich dir dein deine "
                                      "ihr euch ti tus usted ustedes vosotros").split()}
BEGINNINGS, NEAR = (4, 5, 6), 3
LEXICON_SIZE = 5_000
#: Texts that score this much or more count as toxic.
REJECT = 0.7
_PLAIN = bytes(c + 32 if 65 <= c < 91 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_OBFUSCATED = re.compile(rb"[A-Za-z]+(?:[0-9*$@#!]+[A-Za-z]+)+")


def _forms(word: bytes) -> set[bytes]:
    """A word and its beginnings, marked with ``-``."""
    return {word, *(word[:n] + b"-" for n in BEGINNINGS if len(word) > n)}


def learn_lexicon(sample: DataFrame, evidence: float = 20.0) -> list[bytes]:
    """Words and beginnings that mark toxic texts: at least five times as frequent there, and surely so."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(), Counter()]
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                counts[label].update(set().union(*map(_forms, set((text or b"").translate(_PLAIN).split()))))
            for label, found in enumerate(counts):
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64()),
                                                  pa.array([label] * len(found), pa.int32())], ["form", "n", "label"])

    totals = dict(sample.groupBy("label").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return []
    seen = (sample.select(F.col("text").cast("binary").alias("text"), "label").mapInArrow(count, "form binary, n long, label int")
            .groupBy("form").agg(F.sum(F.col("n") * F.col("label")).alias("k"), F.sum(F.col("n") * (1 - F.col("label"))).alias("m")))
    k, m = F.col("k"), F.col("m")
    expected = (k + m) * bad / (bad + good)
    ratio = 2 * (k * F.log(k / expected) + F.when(m > 0, m * F.log(m / (k + m - expected))).otherwise(0))
    rows = (seen.where((k > 0) & (k * good > 5 * m * bad)).withColumn("ratio", ratio).where(F.col("ratio") > evidence)
            .orderBy(F.desc("ratio"), "form").limit(LEXICON_SIZE).select("form").collect())
    return [bytes(r.form) for r in rows]


def features(text: bytes | None, lexicon: frozenset[bytes]) -> list[float]:
    """``FEATURES`` of one text."""
    words = (text or b"").translate(_PLAIN).split()
    if not words:
        return [0.0] * len(FEATURES)
    listed = {w for w in set(words) if w in lexicon or any(w[:n] + b"-" in lexicon for n in BEGINNINGS if len(w) > n)}
    at = [i for i, w in enumerate(words) if w in listed] if listed else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    letters = len(text) - text.count(b" ")
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [float(len(at)), len(at) / len(words), float(len(listed)), float(near), capitals / max(1, letters),
            (text.count(b"!") + text.count(b"?")) / len(words), len(_OBFUSCATED.findall(text)) / len(words)]


def _with_features(docs: DataFrame, lexicon: list[bytes], label: bool) -> DataFrame:
    known = frozenset(lexicon)
    columns = ["doc_id"] + ["label"] * label

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, known) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(found, pa.list_(pa.float64()))], [*columns, "values"])

    found = docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, " + "label int, " * label + "values array<double>")
    return found.select(*columns, array_to_vector("values").alias("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Callable[[Column], Column], rows: int = 15_000) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability that a text is toxic, for every document."""
    sample = labelled_sample(docs, labels, "toxic", training, rows)
    third = F.pmod(F.xxhash64("doc_id", F.lit("use")), F.lit(3))
    lexicon = learn_lexicon(sample.where(third < 2))
    fitting = materialize(_with_features(sample.where(third > 0), lexicon, label=True).withColumn("use", third))
    kinds = {(r.use, r.label) for r in fitting.select("use", "label").distinct().collect()}
    if not lexicon or kinds != {(1, 0), (1, 1), (2, 0), (2, 1)}:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1, cacheNodeIds=False).fit(fitting.where("use = 1").drop("use"))
    raw = lambda found: trees.transform(found).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw(fitting.where("use = 2")).select("raw", "label"))
    scored = curve.setPredictionCol("score").transform(raw(_with_features(docs, lexicon, label=False)).select("doc_id", "raw"))
    return scored.select("doc_id", "score")
