"""Join documents whose word shingles overlap, by searching inverted lists for enough occurrences.

Two documents link if the Jaccard similarity of their sets of shingles is at least ``percent``.
A partner of a document with n shingles must then occur in at least T = n * percent / 100 of its
n inverted lists.

1. Documents with equal sets become one, so a group of copies costs one search.
2. Blocks of documents learn how long the inverted list of each of their shingles is.  A partner
   must occur in one of the n - T + 1 shortest lists, so most documents, whose shingles are mostly
   their own, are done.  The short lists tell the others in which blocks a partner may be.
   Shingles that share a slot (``blocks.slots_of``) count as one list here; any lengths that all
   documents agree on lead to the same links.
3. There, DivideSkip finds the partners: lists other than the longest are merged, documents that
   occur in enough of them are probed by binary search in the longest, and those that reach the
   required overlap are linked.
4. Links form components, which are named by their smallest doc_id.

A document travels once to each block that may hold a partner, never once per partner.

Cases: A-Z are lower-cased; a text with fewer than ``size`` words is one shingle; null and blank
texts have no shingle, link with nothing and are their own component; rows that share a doc_id
share a component; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm import blocks as B
from cinestar.llm.components import components
from cinestar.llm.words import chunks, hash_words, mix
from cinestar.operators.keys import materialize

PAIRWISE = 64
#: Blocks whose short lists one task compares; they hold little, as most documents have none.
BLOCKS_PER_LIST_RANGE = 24
_SET = ["n_shingles", "set_a", "set_b"]


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    out = []
    for a, b in chunks(texts):
        words = hash_words(texts[a:b], fold=True)
        hashes, at = words.windows(size)
        cuts = np.searchsorted(at, words.offsets)
        for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            own = hashes[start:stop]
            if not len(own):
                first, last = words.offsets[i], words.offsets[i + 1]
                own = mix(np.array([sum(int(h) * (2 * j + 3) ** 9 for j, h in enumerate(words.hashes[first:last])) % (1 << 64)],
                                   np.uint64)) if last > first else own
            out.append(np.unique(own))
    return out


def _needed(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Size and 128-bit hash of every document's shingle set."""

    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch["text"].to_pylist(), size)
            sums = [[int(mix(s * np.uint64(k)).sum()) for s in sets] for k in (1, 3)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), *(pa.array(np.array(s, np.uint64).view(np.int64)) for s in sums)],
                ["doc_id", *_SET])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long")


def _spanning(links: np.ndarray) -> np.ndarray:
    """As few of ``links`` as connect the same documents: less than one per document."""
    nodes, ends = np.unique(links, return_inverse=True)
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    for row, (a, b) in enumerate(ends.reshape(-1, 2).tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(row)
    return links[kept]


class InvertedLists:
    """Inverted lists over the distinct shingle sets of one block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners = tokens[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Sets that share enough shingles with ``query``."""
        start, stop = (np.searchsorted(self.tokens, query, side) for side in ("left", "right"))
        length = stop - start
        needed = _needed(len(query), percent)
        by_length = np.argsort(length, kind="stable")
        skipped = min(needed - 1, len(query) // 4)
        merged, long = by_length[:len(query) - skipped], by_length[len(query) - skipped:]
        sizes = length[merged]
        at = np.arange(sizes.sum()) + np.repeat(start[merged] - np.cumsum(sizes) + sizes, sizes)
        shared = np.bincount(self.owners[at], minlength=len(self.sets))
        found = np.flatnonzero(shared >= max(1, needed - skipped))
        probes = query[long]
        total = shared[found] + [np.count_nonzero(B.find(self.sets[i], probes)[1]) for i in found]
        return found[100 * total >= percent * (len(query) + self.sizes[found] - total)].astype(np.int64)


def link_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    count = B.block_count(docs)
    profiles = materialize(_profiles(docs, size))
    firsts = profiles.where("n_shingles > 0").groupBy(*_SET).agg(F.min("doc_id").alias("first"))
    groups = B.in_blocks(docs, count).groupBy("block")
    chosen = firsts.select(B.block_of(F.col("first"), count), F.array("first").alias("keys"),
                           F.lit(None).cast("array<long>").alias("vals"), F.lit("first").alias("kind"))

    def read(table: pa.Table, notes: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ids and shingle sets of the block's first documents of each set."""
        notes = notes.filter(pa.array(notes["kind"].to_numpy(zero_copy_only=False) == "first"))
        ids, where = np.unique(table["doc_id"].to_numpy(), return_index=True)
        kept = where[np.isin(ids, B.flat(notes["keys"]))]
        kept.sort()
        part = table.take(pa.array(kept))
        return part["doc_id"].to_numpy(), shingle_sets(part["text"].to_pylist(), size)

    def lengths(key: tuple[pa.Scalar, ...], table: pa.Table, notes: pa.Table) -> pa.Table:
        _, sets = read(table, notes)
        slots, counts = np.unique(B.slots_of(np.concatenate([np.empty(0, np.uint64), *sets]), count), return_counts=True)
        return B.slot_entries(key[0].as_py(), slots, counts, count)

    def shared(keys: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = B.runs(keys)
        total = np.repeat(np.add.reduceat(vals, starts) if len(starts) else vals, np.diff(np.append(starts, len(keys))))
        return total > 1, total

    def short_lists(key: tuple[pa.Scalar, ...], table: pa.Table, notes: pa.Table) -> pa.Table:
        ids, sets = read(table, notes)
        keys, vals = B.lookup(notes.filter(pa.array(notes["kind"].to_numpy(zero_copy_only=False) == "length")))
        rows = [np.empty((0, 4), np.int64)]
        for doc_id, own in zip(ids, sets):
            at, there = B.find(keys, B.slots_of(own, count))
            length = np.where(there, vals[at] if len(vals) else 1, 1)
            order = np.lexsort((own, length))[:len(own) - _needed(len(own), percent) + 1]
            place = np.flatnonzero(length[order] > 1)
            if len(place):
                rows.append(np.stack([own[order[place]].view(np.int64), np.full(len(place), doc_id),
                                      np.full(len(place), len(own)), place], 1))
        token, doc, n, place = np.concatenate(rows).T
        return pa.table({"range": B.range_of(np.ascontiguousarray(token).view(np.uint64), -(-count // BLOCKS_PER_LIST_RANGE)), "token": token, "doc_id": doc,
                         "block": np.full(len(doc), key[0].as_py()), "n": n, "place": place})

    def routes(table: pa.Table) -> pa.Table:
        """Which blocks each document has to visit: those of earlier documents in its short lists."""
        table = table.sort_by([("token", "ascending"), ("doc_id", "ascending")])
        token, doc, block, n, place = (table[c].to_numpy() for c in ("token", "doc_id", "block", "n", "place"))
        starts = B.runs(token)
        found = [np.empty((0, 2), np.int64)]
        for a, b in zip(starts, np.append(starts[1:], len(token))):
            if b - a > PAIRWISE:
                first = np.unique(block[a:b], return_index=True)[1] + a
                late, early = np.nonzero(np.arange(a, b)[:, None] > first)
                found.append(np.stack([doc[a + late], block[first[early]]], 1))
            elif b - a > 1:
                late, early = np.tril_indices(b - a, -1)
                late, early = late + a, early + a
                most = np.minimum(n[late] - place[late], n[early] - place[early])
                fits = most * (100 + percent) >= percent * (n[late] + n[early])
                found.append(np.stack([doc[late[fits]], block[early[fits]]], 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"doc_id": pairs[:, 0], "target": pairs[:, 1]})

    def send(table: pa.Table, visits: pa.Table) -> pa.Table:
        ids, where = np.unique(table["doc_id"].to_numpy(), return_index=True)
        at = np.searchsorted(ids, visits["doc_id"].to_numpy())
        return pa.table({"target": visits["target"], "doc_id": visits["doc_id"], "text": table["text"].take(pa.array(where[at]))})

    def search(table: pa.Table, visitors: pa.Table) -> pa.Table:
        links = [np.empty((0, 2), np.int64)]
        if visitors.num_rows:
            table = table.sort_by("doc_id")
            distinct: dict[bytes, int] = {}
            sets = shingle_sets(table["text"].to_pylist(), size)
            for i, own in enumerate(sets):
                if len(own):
                    distinct.setdefault(own.tobytes(), i)
            ids = table["doc_id"].to_numpy()[list(distinct.values())]
            lists = InvertedLists([sets[i] for i in distinct.values()])
            for doc_id, own in zip(visitors["doc_id"].to_pylist(), shingle_sets(visitors["text"].to_pylist(), size)):
                near = ids[lists.search(own, percent)]
                links.append(np.stack([np.full(len(near), doc_id), near], 1))
            links = [_spanning(np.concatenate(links))]
        a, b = np.concatenate(links).T
        return pa.table({"a": a, "b": b})

    by_block = lambda notes: groups.cogroup(notes.groupBy("block"))
    found = B.answer(by_block(chosen).applyInArrow(lengths, B.SLOT_ENTRIES), shared)
    notes = found.select("block", "keys", "vals", F.lit("length").alias("kind")).unionByName(chosen)
    postings = by_block(notes).applyInArrow(short_lists, "range long, token long, doc_id long, block long, n long, place long")
    visits = postings.groupBy("range").applyInArrow(routes, "doc_id long, target long").distinct()
    sent = by_block(visits.withColumn("block", B.block_of(F.col("doc_id"), count))).applyInArrow(
        send, "target long, doc_id long, text binary")
    links = groups.cogroup(sent.groupBy("target")).applyInArrow(search, "a long, b long")
    # A partner may be a copy; the copies of a set are linked through its first document.
    least = components(materialize(links).unionByName(profiles.where("n_shingles > 0").join(firsts, _SET).where("doc_id <> first")
                                         .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return profiles.join(least, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
