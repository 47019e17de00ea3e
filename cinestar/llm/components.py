"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import materialize


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Point each node's larger (or, if ``small``, its not larger) neighbours at its least neighbour."""
    ways = links if small else links.union(links.select("b", "a"))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pointed = ways.join(least, "a")
    pointed = pointed.select("b", "least").union(least.select("a", "least")) if small else (
        pointed.where("b > a").select("b", "least"))
    return pointed.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node in the pairs ``links``.

    Each round stores its links in the shared checkpoint folder; the rounds grow with the
    logarithm of the longest chain.  Nodes without links, self links and nulls give no row.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        count = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == state:
            return links.toDF("node", "component").union(links.select("b", "b")).distinct()
        state = count
        links = materialize(_stars(_stars(links, small=False), small=True))
