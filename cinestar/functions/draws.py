"""Repeatable uniform draws from a seed and a row key.

``F.rand`` depends on how rows are partitioned, so it cannot give the same
imputed value twice.  Instead each draw hashes ``seed|key|purpose`` with MD5
and reads 32-bit unsigned integers from the hex digest: one digest yields four
independent draws ("slots").  The same arithmetic is easy to state in SQL
(``('0x' || substr(md5(...), 1 + 8*slot, 8))::BIGINT``), so imputed columns
can be checked exactly against an independent query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def draw_hex_sql(seed: int, key_sql: str, purpose: str) -> str:
    """SQL form of ``draw_hex(seed, key, purpose)`` for a key given as SQL."""
    return f"md5(concat_ws('|', '{int(seed)}', CAST({key_sql} AS STRING), '{purpose}'))"


def draw_slot_sql(hex_sql: str, slot: int) -> str:
    """SQL form of ``draw_slot``."""
    if not 0 <= slot <= 3:
        raise ValueError("an MD5 digest holds four 32-bit slots (0..3)")
    return f"CAST(conv(substring({hex_sql}, {1 + 8 * slot}, 8), 16, 10) AS BIGINT)"


def draw_hex(seed: int, *parts) -> Column:
    """Hex MD5 digest of ``seed|part1|part2...`` (parts are columns or literals)."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[_as_col(p) for p in parts]))


def draw_slot(hex_digest: Column, slot: int) -> Column:
    """Unsigned 32-bit integer held by hex digits ``8*slot .. 8*slot+7``."""
    if not 0 <= slot <= 3:
        raise ValueError("an MD5 digest holds four 32-bit slots (0..3)")
    return F.conv(F.substring(hex_digest, 1 + 8 * slot, 8), 16, 10).cast("long")


def uniform_int(draw: Column, lo, hi) -> Column:
    """Map a 32-bit draw onto the integers ``lo..hi`` inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return lo_c + draw % (hi_c - lo_c + F.lit(1))
