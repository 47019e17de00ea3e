"""Imputed dates and times, and zone-free calendar helpers.

Raw titles carry only years and raw ratings only a mean, so preparation draws
a date within a year (uniform month, then uniform day in that month, February
always ending at 28), a whole-second time of day, and a timestamp within a
window of years.  Draws come from ``draws.draw_hex`` so they depend only on
the seed and the row key.

The ``with_*`` helpers add imputed columns to a DataFrame in small steps: the
hash digest first, then the drawn parts, then the value.  Each digest is
computed once per row and the expression trees stay small.  They are written
as SQL expressions (``selectExpr``), one JVM call per projection, which keeps
planning cheap as well.

All helpers work on zone-less values (``DATE``, ``TIMESTAMP_NTZ``) through
field extraction, never through ``date_format``, so the session time zone has
no effect on any result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.draws import draw_hex_sql, draw_slot_sql

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

MIN_YEAR, MAX_YEAR = 1, 9999


def _days_sql(month: str) -> str:
    return f"CASE WHEN {month} = 2 THEN 28 WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"


def _in_range_sql(year: str) -> str:
    return f"{year} BETWEEN {MIN_YEAR} AND {MAX_YEAR}"


def _keep(df: DataFrame) -> list[str]:
    return [f"`{c}`" for c in df.columns]


def with_imputed_date(df: DataFrame, out: str, year: str, seed: int, key: str,
                      purpose: str) -> DataFrame:
    """Add ``out``: a date in ``year`` with a uniform month and a uniform day in it.

    ``year`` and ``key`` are SQL expressions over ``df``.  NULL when the year
    is NULL or outside 1..9999.  Three narrow projections: the digest, the
    drawn month and day number, then the date.
    """
    h, m, d = f"_{out}_h", f"_{out}_m", f"_{out}_d"
    keep = _keep(df)
    staged = (df.selectExpr(*keep, f"{draw_hex_sql(seed, key, purpose)} AS {h}")
              .selectExpr(*keep, f"1 + {draw_slot_sql(h, 0)} % 12 AS {m}",
                          f"{draw_slot_sql(h, 1)} AS {d}"))
    return staged.selectExpr(
        *keep,
        f"CASE WHEN {_in_range_sql(year)} THEN make_date(CAST({year} AS INT), CAST({m} AS INT), "
        f"CAST(1 + {d} % ({_days_sql(m)}) AS INT)) END AS `{out}`")


def _time_sql(h: str) -> tuple[str, str, str]:
    return (f"{draw_slot_sql(h, 0)} % 24", f"{draw_slot_sql(h, 1)} % 60", f"{draw_slot_sql(h, 2)} % 60")


def with_imputed_time_text(df: DataFrame, out: str, seed: int, key: str,
                           purpose: str) -> DataFrame:
    """Add ``out``: an imputed time of day as zero-padded ``HH:mm:ss`` text (``key`` is SQL)."""
    h = f"_{out}_h"
    keep = _keep(df)
    hour, minute, second = _time_sql(h)
    return (df.selectExpr(*keep, f"{draw_hex_sql(seed, key, purpose)} AS {h}")
            .selectExpr(*keep, f"format_string('%02d:%02d:%02d', {hour}, {minute}, {second}) AS `{out}`"))


def with_imputed_timestamp(df: DataFrame, out: str, start_year: str, end_year: str,
                           seed: int, key: str, as_of_year: int, purpose: str) -> DataFrame:
    """Add ``out``: a whole-second ``TIMESTAMP_NTZ`` in a window of years.

    With ``hi = min(end or Y, Y)`` and ``lo = max(start, Y - 10)`` (swapped
    when ``lo > hi``), the year is uniform in ``[lo, hi]``, so the window
    normally covers the last ten years; month, day and time of day follow.
    ``start_year``, ``end_year`` and ``key`` are SQL expressions over ``df``.
    """
    lo, hi, hd, ht = f"_{out}_lo", f"_{out}_hi", f"_{out}_hd", f"_{out}_ht"
    y, m, d = f"_{out}_y", f"_{out}_m", f"_{out}_d"
    keep = _keep(df)
    y_hi = f"least(coalesce({end_year}, {as_of_year}), {as_of_year})"
    y_lo = f"greatest({start_year}, {as_of_year - 10})"
    staged = (
        df.selectExpr(*keep,
                      f"least({y_lo}, {y_hi}) AS {lo}", f"greatest({y_lo}, {y_hi}) AS {hi}",
                      f"{draw_hex_sql(seed, key, purpose + '_date')} AS {hd}",
                      f"{draw_hex_sql(seed, key, purpose + '_time')} AS {ht}")
        .selectExpr(*keep, ht,
                    f"{lo} + {draw_slot_sql(hd, 2)} % ({hi} - {lo} + 1) AS {y}",
                    f"1 + {draw_slot_sql(hd, 0)} % 12 AS {m}",
                    f"{draw_slot_sql(hd, 1)} AS {d}")
    )
    hour, minute, second = _time_sql(ht)
    return staged.selectExpr(
        *keep,
        f"CASE WHEN {_in_range_sql(y)} THEN make_timestamp_ntz(CAST({y} AS INT), CAST({m} AS INT), "
        f"CAST(1 + {d} % ({_days_sql(m)}) AS INT), CAST({hour} AS INT), CAST({minute} AS INT), "
        f"CAST({second} AS INT)) END AS `{out}`")


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a zone-less timestamp (the integer form of HH:mm:ss)."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")


def month_abbrev(d: Column) -> Column:
    """English three-letter month of a date (zone-free); NULL stays NULL."""
    return F.when(d.isNotNull(),
                  F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d)))

