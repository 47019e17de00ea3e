"""Find benchmark passages in documents, also where some words were replaced, by spaced seeds.

A seed is a hash over ``SPAN`` neighbouring words of which a fixed mask leaves some out.  The masks
leave out every choice of two of four groups of positions, so a stretch of ``SPAN`` words with up to two
replaced words still has a seed in common with its source.  Seeds of documents are joined with those of
the benchmark; each hit gives an alignment of a document with an item, and along it the longest run is
kept in which words agree often enough.  A hit that continues another one word further on gives the same
alignment, so only first hits are listed; texts that repeat a few words over and over have few of them.

The benchmark is cut into slices of at most ``slice_bytes`` of text.  Only one slice at a time travels to
the tasks, and all documents are read once per slice, whatever the size of the benchmark; ordinary
benchmarks are one slice.

Cases: A-Z are lower-cased; null and empty texts leak nothing; items with fewer than ``SPAN`` words are
too short to be told from chance and never match; repeated items are reported each; repeated documents
give a row each, whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm import blocks as B
from cinestar.llm.words import chunks, hash_words, mix

SPAN = 12
_GROUPS = [range(i, SPAN, 4) for i in range(4)]
MASKS = [sorted({*range(SPAN)} - {*_GROUPS[i], *_GROUPS[j]}) for i in range(4) for j in range(i)]
LEAKS = "doc_id long, text_id long, leaks array<struct<item_id:long,start:long,length:long,matched:long>>"
_LEAK_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "length", "matched")]))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 22


def _seeds(hashes: np.ndarray, mask: list[int]) -> np.ndarray:
    """Seed at each word, over the words after it that ``mask`` looks at."""
    n = max(0, len(hashes) - SPAN + 1)
    total = np.full(n, mask[0] * 64 + mask[1] + 1, np.uint64)
    for j in mask:
        total *= _STEP
        total += hashes[j:n + j]
    return total


class Benchmark:
    """Spaced seeds of benchmark items, and the items' words to verify hits."""

    def __init__(self, item_ids: np.ndarray, texts: list[bytes | None]):
        words = hash_words(texts, fold=True)
        self.ids, self.words, self.offsets = item_ids, words.hashes, words.offsets
        owner, inside = words.text_of(), np.flatnonzero(np.arange(len(words.hashes)) + SPAN <= words.last())
        item, place = owner[inside], inside - words.offsets[owner[inside]]
        found = [_seeds(words.hashes, m) if len(inside) else np.empty(0, np.uint64) for m in MASKS]
        seeds = np.concatenate([s[inside] for s in found])
        before = np.concatenate([s[np.maximum(inside - 1, 0)] for s in found])
        self.seeds = np.unique(seeds)
        # The number of a seed, then that of the seed one word before it in the item, or 0 at the item's start.
        before = np.where(np.tile(place, len(MASKS)) > 0, np.searchsorted(self.seeds, before) + 1, 0)
        pairs = np.searchsorted(self.seeds, seeds) * self._width() + before
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.item, self.place = pairs[order], np.tile(item, len(MASKS))[order], np.tile(place, len(MASKS))[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(self.seeds)] = True

    def _width(self) -> int:
        return len(self.seeds) + 1

    @staticmethod
    def _slot(seeds: np.ndarray) -> np.ndarray:
        return (mix(seeds) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def alignments(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct pairs of item and document position of the item's first word."""
        found = [np.empty((0, 2), np.int64)]
        for mask in MASKS:
            seeds = _seeds(hashes, mask)
            at = np.flatnonzero(self.maybe[self._slot(seeds)])
            number, there = B.find(self.seeds, seeds[at])
            at, number = at[there], number[there] * self._width()
            first, last = np.searchsorted(self.pairs, number), np.searchsorted(self.pairs, number + self._width())
            # Places whose seed before is the document's seed before continue an earlier hit.
            before, follows = B.find(self.seeds, seeds[np.maximum(at - 1, 0)])
            follows &= at > 0
            skip, resume = (np.where(follows, np.searchsorted(self.pairs, number + before + 1, side), first) for side in ("left", "right"))
            start, at = np.concatenate([first, resume]), np.tile(at, 2)
            count = np.concatenate([skip, last]) - start
            hit = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            found.append(np.stack([self.item[hit], np.repeat(at, count) - self.place[hit]], 1))
        return np.unique(np.concatenate(found), axis=0)

    def verify(self, words: np.ndarray, item: int, begin: int, share: float) -> tuple[int, int, int] | None:
        """Start, length and agreeing words of the best common run, or None if it is too short.

        Each replaced word costs as much as ``share / (1 - share)`` agreeing ones bring.
        """
        own = self.words[self.offsets[item]:self.offsets[item + 1]]
        skip = max(0, -begin)
        same = own[skip:len(words) - begin] == words[begin + skip:begin + len(own)]
        gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1.0, -share / (1 - share)))])
        low = np.minimum.accumulate(gain)
        stop = int(np.argmax(gain - low))
        start = int(np.argmin(gain[:stop + 1]))
        matched = int(same[start:stop].sum())
        return (begin + skip + start, stop - start, matched) if stop - start >= SPAN else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.75, slice_bytes: int = 2 << 20) -> DataFrame:
    """``doc_id`` and ``leaks`` of every document: item, first word, words and agreeing words of each passage.

    ``share`` is how many of a passage's words have to agree.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    slices = max(1, -(-int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes))
    found = None
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).toArrow()
        ids = np.array([-1 if x is None else x for x in rows["item_id"].to_pylist()], np.int64)
        index = docs.sparkSession.sparkContext.broadcast((ids, rows["text"].to_pylist()))
        leaks = docs.mapInArrow(_searcher(index, share), LEAKS).withColumn("slice", F.lit(i))
        found = leaks if found is None else found.union(leaks)
    if slices == 1:
        return found.select("doc_id", "leaks")
    # Equal rows have equal leaks in every slice; they are put together once and repeated.
    by_start = lambda x: F.struct(x["start"], x["item_id"], x["length"], x["matched"])
    restored = lambda x: F.struct(x["item_id"], x["start"], x["length"], x["matched"])
    whole = F.flatten(F.transform(F.collect_set(F.struct("slice", "leaks")), lambda part: part["leaks"]))
    rows = found.groupBy("doc_id", "text_id").agg(whole.alias("leaks"), (F.count("*") / slices).cast("int").alias("copies"))
    return rows.select("doc_id", F.transform(F.array_sort(F.transform("leaks", by_start)), restored).alias("leaks"),
                       F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "leaks")


def _searcher(index, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Benchmark(*index.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in chunks(texts):
                words = hash_words(texts[a:b], fold=True)
                leaks = [[] for _ in range(b - a)]
                pairs = items.alignments(words.hashes)
                length = np.diff(items.offsets)[pairs[:, 0]]
                # An alignment belongs to the texts that it overlaps by enough words.
                first = np.searchsorted(words.offsets, pairs[:, 1] + SPAN, side="left") - 1
                last = np.searchsorted(words.offsets, pairs[:, 1] + length - SPAN, side="right") - 1
                for (item, begin), low, high in zip(pairs.tolist(), first.tolist(), last.tolist()):
                    for doc in range(max(0, low), min(high, b - a - 1) + 1):
                        start, stop = words.offsets[doc], words.offsets[doc + 1]
                        run = items.verify(words.hashes[start:stop], item, int(begin - start), share) if stop - start >= SPAN else None
                        if run:
                            leaks[doc].append((int(items.ids[item]), *run))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), batch["text_id"].slice(a, b - a),
                     pa.array([sorted(set(x), key=lambda r: (r[1], r[0])) for x in leaks], _LEAK_TYPE)],
                    ["doc_id", "text_id", "leaks"])
    return run
