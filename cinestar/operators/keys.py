"""Dense surrogate keys 1..N in a sort order.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition moves every row into
one task.  ``with_surrogate_key`` gives the same numbers with the work spread
over the cluster:

1. Rows that are equal in every column become one row with their number, its
   weight.  Copies are combined before the shuffle, so a row that makes up a
   third of the table costs one row per task.  Weights over ``COPIES`` are cut
   into numbered parts, so no task repeats one row without end.
2. Range-partition and sort on the order and then on all other columns
   (``orderBy``).  As no two rows are equal any more, the order is total: a
   task that is run again puts every row in the same place.
3. Number the copies of each row within its partition, and store one row for all
   of them, with its weight and the place of its first copy, as Parquet in the
   shared checkpoint folder.  The sort runs once, its layout survives the loss of
   executors, and later steps read only the columns they need.
4. Add up the weights per partition (one row per partition), turn the sums into
   running offsets, and broadcast them; the size of that table is bounded by the
   number of partitions, not by the data.
5. Repeat each stored row by its weight.  Key = offset of the partition + place of
   the copy in the partition.

A table may bring its own ``weight`` column, which lets a fan-out (for example
one rating repeated once per credit) be shuffled and sorted at its smaller,
unexpanded size.

``small_dense_key`` is the single-task form for sets bounded by the calendar
(distinct dates, distinct times of day).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.session import checkpoint_dir
from cinestar.sources.catalog import work_folder

COPIES = 100_000
_PID, _PLACE, _OFF, _WEIGHT, _PART, _REP = "_sk_pid", "_sk_place", "_sk_off", "_sk_weight", "_sk_part", "_sk_rep"


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_by]


def with_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str,
                       weight: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add column ``name`` numbering rows 1..N by ``order_by``, then by all other columns.

    All columns sort ascending with nulls last.  When ``weight`` names a positive
    integer column, each row is repeated that many times and every copy gets its own
    key; such rows are taken as they come, so a row that makes up a large share of
    them should be combined beforehand.
    The result has the input's columns without the weight (or only ``keep``, which
    spares storing sort-only columns) followed by ``name``.
    """
    columns = [c for c in df.columns if c != weight]
    out_cols = list(keep or columns)
    distinct = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_WEIGHT)) if weight is None
                else df.withColumnRenamed(weight, _WEIGHT))
    parts = distinct.withColumn(_PART, F.explode(F.sequence(F.lit(0), F.floor((F.col(_WEIGHT) - 1) / COPIES))))
    size = F.least(F.lit(COPIES), F.col(_WEIGHT) - F.col(_PART) * COPIES).cast("int")
    total_order = [*order_by, *(c for c in columns if c not in order_by), _PART]
    placed = stored(parts.orderBy(*_sort_columns(total_order))
                    .select(*out_cols, size.alias(_WEIGHT), F.explode(F.sequence(F.lit(1), size)).alias(_REP))
                    .select(*out_cols, _WEIGHT, _REP, F.monotonically_increasing_id().alias(_PLACE))
                    .where(F.col(_REP) == 1).drop(_REP))

    # The id holds the number of the partition above its lower 33 bits, and the place in it below.
    pid = F.shiftright(_PLACE, 33)
    sizes = placed.groupBy(pid.alias(_PID)).agg(F.sum(_WEIGHT).alias(_OFF))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum(_OFF).over(before), F.lit(0)).alias(_OFF))
    first = F.col(_OFF) + F.col(_PLACE) - F.shiftleft(_PID, 33) + 1
    return placed.withColumn(_PID, pid).join(F.broadcast(offsets), _PID).select(
        *out_cols, F.explode(F.sequence(first, first + F.col(_WEIGHT) - 1)).alias(name))


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet files in the shared checkpoint folder and read it from there."""
    folder = work_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_dense_key(df: DataFrame, order_by: Sequence, name: str) -> DataFrame:
    """``row_number`` over the whole frame, for calendar-bounded sets only."""
    w = Window.orderBy(*_sort_columns(order_by))
    return df.withColumn(name, F.row_number().over(w).cast("long"))
