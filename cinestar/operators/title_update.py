"""Bringing a published title dimension up to date without renumbering it.

Other tables and saved reports refer to titles by ``dim_title_id``, so a title keeps its key for good:
changed attributes are overwritten, new titles get the keys after the highest one, and none is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import materialize, with_surrogate_key
from cinestar.operators.star import DIM_TITLE_COLUMNS, described_titles

ATTRIBUTES = DIM_TITLE_COLUMNS[2:]


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The row of each ``key`` from the last file and, within it, the last line; rows without key are left out.

    ``rows`` carries ``file`` and ``line_no``, which the result does not have.
    """
    columns = [c for c in rows.columns if c not in ("file", "line_no")]
    newest = F.max_by(F.struct(*columns), F.struct("file", "line_no")).alias("newest")
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(newest).select("newest.*")


def replace_rows(staged: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``staged`` with the rows of ``newer`` in place of those with the same ``key``."""
    return staged.select(*newer.columns).join(newer.select(key), key, "left_anti").unionByName(newer)


def update_titles(published: DataFrame, titles: DataFrame, episodes: DataFrame) -> DataFrame:
    """The dimension as ``titles`` and ``episodes`` now describe it, and each title's ``change``.

    ``change`` is ``new``, ``changed`` or ``same``.  Published titles that ``titles`` lacks stay as they are.
    """
    old = published.select("tconst", "dim_title_id", F.struct(*ATTRIBUTES).alias("old"))
    now = described_titles(titles, episodes).select("tconst", F.struct(*ATTRIBUTES).alias("now"), "in_dimension")
    both = materialize(old.join(now, "tconst", "full").where(F.col("dim_title_id").isNotNull() | F.col("in_dimension")))
    known = both.where("dim_title_id is not null").select(
        "dim_title_id", "tconst", F.coalesce("now", "old").alias("row"),
        F.when(F.col("now").isNull() | F.col("now").eqNullSafe(F.col("old")), "same").otherwise("changed").alias("change"))
    highest = published.agg(F.max("dim_title_id")).first()[0] or 0
    added = with_surrogate_key(both.where("dim_title_id is null").select("tconst", F.col("now").alias("row")),
                               ["tconst", "row"], "place")
    added = added.select((F.col("place") + highest).alias("dim_title_id"), "tconst", "row", F.lit("new").alias("change"))
    return known.unionByName(added).select("dim_title_id", "tconst", "row.*", "change")
