"""Order MinHash fingerprints, which are sensitive to edit distance.

A text's k-mers (runs of ``K`` code points) are numbered by occurrence, so a
repeated k-mer counts each time, and hashed to ``SLOTS`` slots.  Each slot keeps
its two k-mers of smallest hash, in the order in which they stand in the text,
and hashes that pair to 16 bits.  Texts that share k-mers in the same order agree
in many slots; moving passages around breaks the pairs, unlike with plain MinHash.

Cases: a text shorter than ``K`` is its own only k-mer; the fingerprint of a null
or empty text is all zeros and is like itself; slots that are empty in both texts
don't count; equal texts have equal fingerprints, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.blocks import block_count
from cinestar.llm.words import mix

K, SLOTS, ENOUGH = 8, 64, 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = np.uint64(58)
_SLOT_STARTS = np.arange(SLOTS, dtype=np.uint64) << _SLOT_BITS
RESULT = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _smallest(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the two smallest hashes of each slot, and how many hashes the slot has."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    start = np.searchsorted(ranked, _SLOT_STARTS)
    size = np.diff(np.append(start, len(ranked)))
    top = len(order) - 1
    return order[np.minimum(start, top)], order[np.minimum(start + 1, top)], size


def sketch(text: str) -> np.ndarray:
    """The fingerprint as one 16-bit number per slot; 0 marks an empty slot."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(SLOTS, np.uint16)
    width = min(K, len(codes))
    n = len(codes) - width + 1
    codes += np.uint64(1)
    grams = codes[:n].copy()
    for j in range(1, width):
        grams *= _STEP
        grams += codes[j:n + j]
    grams = mix(grams)
    # A stable sort brings equal k-mers together in text order.
    at = np.argsort(grams, kind="stable")
    kind = grams[at]
    new = np.ones(n, bool)
    new[1:] = kind[1:] != kind[:-1]
    index = np.arange(n)
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    hashes = mix(kind + occurrence.astype(np.uint64) * _STEP)
    few = np.arange(n)
    if n > 2 * ENOUGH * SLOTS:
        low = hashes & np.uint64((1 << 58) - 1)
        few = np.flatnonzero(low < np.uint64(int((1 << 58) * ENOUGH * SLOTS / n)))
    first, second, size = _smallest(hashes[few])
    if len(few) < n and size.min() < 2:
        few = np.arange(n)
        first, second, size = _smallest(hashes)
    first, second = at[few[first]], at[few[second]]
    second = np.where(size > 1, second, first)
    pairs = mix(grams[np.minimum(first, second)] * _STEP + grams[np.maximum(first, second)]) >> np.uint64(48)
    return np.where(size > 0, np.maximum(pairs, 1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the slots filled in either sketch that agree; 1.0 for two empty texts."""
    filled = np.count_nonzero(a | b)
    return np.count_nonzero((a == b) & (a != 0)) / filled if filled else 1.0


def _hex(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def with_neighbours(docs: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents in sorted partitions, each closed by the document that follows it.

    Ranges start at ids found by a quantile sketch.  The first document of each range is
    sent to the range before it as well (that of the first range to the last), marked ``closing``.
    Each text thus moves once, and no task sees more than one range.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    count = block_count(docs, block_bytes)
    points = [i / count for i in range(count)]
    found = docs.agg(F.percentile_approx("doc_id", points, 20 * count), F.min("doc_id")).first()
    starts = np.unique(np.array([*(found[0] or []), found[1] or 0], np.int64))
    last = len(starts) - 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, ids, side="right") - 1
            firsts = np.flatnonzero(starts[at] == ids)
            rows = np.concatenate([np.arange(len(ids)), firsts])
            before = np.where(at[firsts] == 0, last, at[firsts] - 1)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [taken["doc_id"], taken["text"], pa.array(np.concatenate([at, before]).astype(np.int32)),
                 pa.array(np.arange(len(rows)) >= len(ids))], ["doc_id", "text", "range", "closing"])

    dealt = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(deal, "doc_id long, text string, range int, closing boolean")
    return dealt.repartitionById(last + 1, "range").sortWithinPartitions("closing", "doc_id", "text")


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last half is replaced by the next text's beginning.

    The next document is that of the next larger doc_id, after the last the first; rows that share a
    doc_id follow each other in the order of their texts.  Rows without doc_id have no place in that
    order and are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, closing in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "closing"))):
                text = text or ""
                if closing and held is None:
                    continue
                own = sketch(text)
                if held:
                    before, old, old_sketch = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    changed = sketch(edited)
                    rows.append((before, len(old), edited, _hex(old_sketch), _hex(changed),
                                 likeness(old_sketch, changed), likeness(old_sketch, own)))
                held = None if closing else (doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in RESULT.split(", ")])

    return with_neighbours(docs).mapInArrow(compare, RESULT)
