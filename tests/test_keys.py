"""Dense keys: equal to a global row_number, weighted expansion, any partitioning."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinestar.operators.keys import with_surrogate_key

ORDER = ["timestamp", "tconst", "rating"]


def expected_keys(df):
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER])
    return df.withColumn("k", F.row_number().over(w).cast("long"))


def test_keys_equal_row_number(spark, sf001):
    r = spark.read.parquet(os.path.join(sf001, "title_ratings.parquet")).repartition(13)
    keyed = with_surrogate_key(r, ORDER, "k")
    ref = expected_keys(r)
    assert keyed.count() == r.count()
    assert keyed.exceptAll(ref).count() == 0


def test_weighted_keys_expand_each_row(spark, sf001):
    r = spark.read.parquet(os.path.join(sf001, "title_ratings.parquet"))
    w = r.withColumn("p", (F.abs(F.xxhash64("tconst")) % 4 + 1).cast("long"))
    keyed = with_surrogate_key(w, ORDER, "k", weight="p")
    expanded = w.withColumn("_x", F.explode(F.sequence(F.lit(1), F.col("p").cast("int")))).drop("_x", "p")
    assert keyed.exceptAll(expected_keys(expanded)).count() == 0


def test_hot_tied_rows_still_dense(spark):
    # Made-up rows: a third of them identical, to exercise a hot tied group.
    rows = [("hot", 5.0, None)] * 300 + [(f"t{i}", float(i % 10), None) for i in range(600)]
    df = spark.createDataFrame(rows, "tconst string, rating double, timestamp timestamp_ntz")
    keys = sorted(r["k"] for r in with_surrogate_key(df, ORDER, "k").collect())
    assert keys == list(range(1, 901))


def test_salted_join_equals_plain_join(spark):
    from cinestar.operators.joins import hot_keys, lookup_join
    # Made-up rows: one key holds half of the big side, one lookup key is repeated.
    big = spark.createDataFrame([("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(3000)]
                                + [(None, 1)], "k string, v bigint")
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"L{i}") for i in range(0, 3000, 2)]
                                   + [("k0", "again")], "k string, label string")
    assert hot_keys(big, "k", hot_share=0.1, sample_fraction=1.0, min_sampled_rows=10).count() == 1
    assert hot_keys(big.limit(5), "k", sample_fraction=1.0).count() == 0
    for how in ("inner", "left"):
        salted = lookup_join(big, lookup, "k", how, hot_share=0.1, sample_fraction=1.0,
                             min_sampled_rows=10)
        plain = big.join(lookup, "k", how)
        assert salted.columns == plain.columns
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_copies_are_stored_once(spark):
    df = spark.createDataFrame([("a", 40), ("b", 2), ("c", 1)], "name string, n bigint")
    keyed = with_surrogate_key(df, ["name"], "k", weight="n")
    assert [r["k"] for r in keyed.orderBy("name", "k").collect()] == list(range(1, 44))
    assert spark.read.parquet(*keyed.inputFiles()).count() == 3
