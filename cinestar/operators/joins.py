"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the ratings (a hugely popular title) would leave one task doing a
third of the work.  ``lookup_join`` joins a large table to a lookup table
with at most one row per key and salts the hot keys:

1. A seeded sample of the large side estimates each key's share of rows.
   Keys whose share is at least ``hot_share`` are *hot*; at most
   ``1 / hot_share`` keys can qualify, so the hot-key table has a proven
   size bound and is broadcast.  Each hot key gets ``buckets`` in proportion
   to its share, so every bucket holds about ``hot_share`` of the rows.
2. Large-side rows of a hot key get a salt in ``0 .. buckets-1`` from a hash
   of the row (deterministic, so a recomputed task routes rows the same
   way); all other rows get salt 0.
3. The lookup row of a hot key is repeated once per bucket (at most
   ``1 / hot_share`` extra rows in all); other lookup rows keep salt 0.
4. One shuffle join on ``(key, salt)``: a hot key's rows are spread over
   ``buckets`` tasks.

Salting only decides *where* a row is joined, never *whether*: each
large-side row meets every lookup row of its key exactly once, so the result
is exactly that of the plain join (even if the lookup repeats a key), and a
key misjudged by the sample costs balance, not correctness.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

DEFAULT_HOT_SHARE = 0.001
DEFAULT_SAMPLE_FRACTION = 0.01
# A share estimated from fewer sampled rows of a key is noise.
MIN_SAMPLED_ROWS = 30
# Session settings that override the three defaults above.
HOT_SHARE_CONF = "cinestar.skew.hotShare"
SAMPLE_FRACTION_CONF = "cinestar.skew.sampleFraction"
MIN_SAMPLED_ROWS_CONF = "cinestar.skew.minSampledRows"
_SALT, _BUCKETS = "_salt", "_buckets"


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE,
             sample_fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = 11,
             min_sampled_rows: int = MIN_SAMPLED_ROWS) -> DataFrame:
    """(key, buckets) for keys of ``df`` holding at least ``hot_share`` of its rows.

    Shares are estimated on a seeded sample.  At most ``1 / hot_share`` keys
    can qualify, whatever the size of ``df``.  The list is computed once and
    returned as stored rows, so all its readers see the same keys.
    """
    counts = df.select(key).sample(fraction=sample_fraction, seed=seed).rollup(key).agg(
        F.count(F.lit(1)).alias("n"), F.grouping(key).alias("is_total"))
    top = counts.orderBy(F.desc("n")).limit(int(1 / hot_share) + 2).collect()
    per_bucket = max(sum(r["n"] for r in top if r["is_total"]) * hot_share, 1.0)
    found = [(r[key], math.ceil(r["n"] / per_bucket)) for r in top
             if not r["is_total"] and r[key] is not None and r["n"] >= max(per_bucket, min_sampled_rows)]
    schema = StructType([df.select(key).schema[0], StructField(_BUCKETS, IntegerType())])
    return df.sparkSession.createDataFrame(found, schema)


def _hot_keys_by_settings(df: DataFrame, key: str, hot_share: float | None = None, sample_fraction: float | None = None,
                          min_sampled_rows: int | None = None) -> DataFrame:
    """``hot_keys`` with thresholds that aren't given taken from the session settings, else from the defaults."""
    conf = df.sparkSession.conf
    if hot_share is None:
        hot_share = float(conf.get(HOT_SHARE_CONF, str(DEFAULT_HOT_SHARE)))
    if sample_fraction is None:
        sample_fraction = float(conf.get(SAMPLE_FRACTION_CONF, str(DEFAULT_SAMPLE_FRACTION)))
    if min_sampled_rows is None:
        min_sampled_rows = int(conf.get(MIN_SAMPLED_ROWS_CONF, str(MIN_SAMPLED_ROWS)))
    return hot_keys(df, key, hot_share, sample_fraction, min_sampled_rows=min_sampled_rows)


def spread_join(left: DataFrame, right: DataFrame, key: str, left_heat: DataFrame | None = None,
                right_heat: DataFrame | None = None) -> DataFrame:
    """Inner join of two tables that may both repeat a key, with hot keys of either side cut into a grid.

    A key that is hot on the left gets rows of tasks, one that is hot on the right
    gets columns of tasks.  A left row goes to one row of the grid and is repeated
    for each of its columns, a right row the other way round, so every pair of rows
    meets in exactly one task.  A key repeats a row at most as often as the key has
    buckets on the other side, which is less than the pairs that the row is part of.
    Key shares are estimated on the ``_heat`` frames, where given (see ``lookup_join``).
    """
    rows, columns = "_grid_row", "_grid_column"
    hot = [_hot_keys_by_settings((heat if heat is not None else side).select(key), key).withColumnRenamed(_BUCKETS, name)
           for side, heat, name in ((left, left_heat, rows), (right, right_heat, columns))]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in side.columns])
        known = side.join(F.broadcast(hot[0]), key, "left").join(F.broadcast(hot[1]), key, "left")
        return known.select(*[F.col(f"`{c}`") for c in side.columns],
                            F.pmod(row_hash, F.coalesce(own, F.lit(1))).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(other))

    return dealt(left, rows, columns).join(dealt(right, columns, rows), [key, rows, columns]).drop(rows, columns)


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                heat: DataFrame | None = None, hot_share: float | None = None,
                sample_fraction: float | None = None,
                min_sampled_rows: int | None = None) -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys of ``big`` salted over several tasks.

    ``lookup`` normally has one row per key.  ``how`` is ``inner`` or
    ``left``.  Key shares are estimated on ``heat`` (a cheaper frame with the
    same key distribution, such as the raw table ``big`` is derived from),
    or on ``big`` itself.  The result has ``big``'s columns followed by
    ``lookup``'s other columns, as the plain join would.  Thresholds not
    given come from the session settings ``cinestar.skew.hotShare``,
    ``cinestar.skew.sampleFraction`` and ``cinestar.skew.minSampledRows``,
    else from the module defaults.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    source = (heat if heat is not None else big).select(key)
    found = _hot_keys_by_settings(source, key, hot_share, sample_fraction, min_sampled_rows)
    hot = F.broadcast(found)
    buckets = F.coalesce(F.col(_BUCKETS), F.lit(1))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = big.join(hot, key, "left").withColumn(
        _SALT, F.pmod(row_hash, buckets).cast("int")).drop(_BUCKETS)
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), buckets - 1))).drop(_BUCKETS)
    return salted_big.join(salted_lookup, [key, _SALT], how).drop(_SALT)
