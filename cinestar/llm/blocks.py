"""Blocks of documents that ask the whole corpus about their keys.

Documents are dealt to blocks of a few megabytes by a hash of their id.  A block
sends each of its distinct keys once, as sorted arrays cut into ranges of the
key space; the task that holds a range sees every block's entry for a key and
answers the blocks.  A key that occurs in a third of all documents is therefore
one entry per block, never one row per document, and no task holds more than
one block of text or one range of keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ENTRIES = "range long, block long, keys array<long>, vals array<long>"
SLOT_ENTRIES = "range long, block long, keys array<int>, vals array<long>"
ANSWERS = "block long, keys array<long>, vals array<long>"
_LOW = np.uint64(0xFFFFFFFF)


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks for the texts of ``docs``, from their total size."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-int(total) // block_bytes))


def block_of(doc_id, count: int):
    """Column with the block of a document id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(count)).alias("block")


def in_blocks(docs: DataFrame, count: int) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes, and ``block`` of every document."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), block_of(F.col("doc_id"), count))


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrow lists of signed integers as wide as ``values``, cut at ``ends`` (the first list starts at 0)."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(f"i{values.itemsize}")))


def range_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges of the key space holds each key."""
    return (((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)


def slots_of(keys: np.ndarray, count: int) -> np.ndarray:
    """Round keys, in their order, to 2**32 slots in each of ``count`` ranges; the upper half is the range.

    Keys rarely share a slot, at any ``count``, as ranges hold about as many keys each.
    """
    wide = (keys >> np.uint64(32)) * np.uint64(count)
    inside = (wide & _LOW) + ((keys & _LOW) * np.uint64(count) >> np.uint64(32))
    return wide & ~_LOW | np.minimum(inside, _LOW)


def slot_entries(block: int, slots: np.ndarray, vals: np.ndarray, count: int) -> pa.Table:
    """As ``entries``, for sorted distinct slots, which travel in half the bytes of keys."""
    ends = np.searchsorted((slots >> np.uint64(32)).astype(np.int64), np.arange(count), side="right")
    return pa.table({"range": np.arange(count), "block": np.full(count, block),
                     "keys": lists((slots & _LOW).astype(np.uint32), ends), "vals": lists(vals, ends)})


def entries(block: int, keys: np.ndarray, vals: np.ndarray | None, count: int) -> pa.Table:
    """A block's sorted distinct ``keys`` with ``vals``, if any; one row per range of the key space."""
    ends = np.searchsorted(range_of(keys, count), np.arange(count), side="right")
    return pa.table({"range": np.arange(count), "block": np.full(count, block),
                     "keys": lists(keys, ends),
                     "vals": pa.nulls(count, pa.list_(pa.int64())) if vals is None else lists(vals, ends)})


def flat(column: pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """All values of a column of lists, end to end."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return (np.concatenate(parts) if parts else np.empty(0, np.int64)).astype(np.int64, copy=False).view(dtype)


def answer(sent: DataFrame, combine: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Answer blocks about their keys.

    ``combine(keys, vals)`` gets all entries of a range ordered by key (no
    ``vals`` if the blocks sent none) and returns a mask of the entries to answer
    and the values for all entries, or None to answer with the keys alone.  Blocks
    that sent slots are answered with whole slots.
    """

    def reply(table: pa.Table) -> pa.Table:
        keys, vals = flat(table["keys"], np.uint64), flat(table["vals"])
        if table.schema.field("keys").type.value_type == pa.int32():
            keys = keys & _LOW | np.uint64(table["range"][0].as_py() << 32)
        blocks = table["block"].to_numpy()
        sizes = np.concatenate([[0], *(np.diff(c.offsets.to_numpy()) for c in table["keys"].chunks)])[1:].astype(np.int64)
        senders = np.repeat(blocks, sizes)
        order = np.argsort(keys, kind="stable")
        keys, vals, senders = keys[order], vals[order] if len(vals) else vals, senders[order]
        mask, values = combine(keys, vals)
        keys, senders = keys[mask], senders[mask]
        order = np.argsort(senders, kind="stable")
        who = np.unique(blocks)
        ends = np.searchsorted(senders[order], who, side="right")
        return pa.table({"block": who, "keys": lists(keys[order], ends),
                         "vals": pa.nulls(len(who), pa.list_(pa.int64())) if values is None
                         else lists(values[mask][order], ends)})

    return sent.groupBy("range").applyInArrow(reply, ANSWERS)


def runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal values in sorted ``keys``."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)


def lookup(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers as sorted keys and their values, if any."""
    keys, vals = flat(table["keys"], np.uint64), flat(table["vals"])
    order = np.argsort(keys)
    return keys[order], vals[order] if len(vals) else vals


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
