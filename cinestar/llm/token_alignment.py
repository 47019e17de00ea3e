"""How two tokenizers cut the same texts: groups of tokens with common ends, and how often tokens end together.

The byte offsets where tokens of both tokenizers end cut them into groups; the last two tokens of a
group form a link.  A link's weight is the number of times that its two ids are linked in all texts.

Counting works by external runs.  The tasks that encode texts collect their links as sorted runs, cut
by the second tokenizer's id (the radix) and compressed with zstd.  A counting task merges the runs of
its ids with a heap.  The order is by the second id first, so once an id is done, its largest count is
known.  The weights then go back to the links that each document has kept, compressed too.

Sizes: of two tokens that end together, the shorter one's bytes end the longer one's, so there are at most
as many different links as all tokens of both vocabularies have bytes (about half a million), however
large the corpus.  That bounds a task's run, and the table of weights that is sent to all tasks.

Cases: null and empty texts, and texts that one of the tokenizers doesn't give back byte by byte, have no
tokens.  Special tokens written in a text are ordinary text.  Repeated rows each count and give a row; rows
without ``doc_id`` too.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import stored

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PARTS = 64
FAN_IN = 64
BATCH_BYTES = 4 << 20
LIMIT = 1 << 16
NO_LINKS = np.empty(0, np.int32)
ENCODED = ("part int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _flat(lists: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


class Aligner:
    """Encodes texts with a byte-level vocabulary of ranks and with a piece model, and matches the tokens' ends."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=WORD, mergeable_ranks=tokens, special_tokens={})
        self.second = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if max(*tokens.values(), len(names) - 1) >= LIMIT:
            raise ValueError(f"ids of {LIMIT} and more are not supported")
        self.second_bytes = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                             for i, n in enumerate(names)]
        self.sizes = [np.zeros(LIMIT, np.int64), np.array([len(t) for t in self.second_bytes])]
        self.sizes[0][list(tokens.values())] = [len(t) for t in tokens]
        # Each id as text, followed by the mark that stands after it within or at the end of its half of a group.
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(LIMIT)]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """Token counts, number of groups, hash of the groups, and sorted links of each text."""
        found = [(0, 0, 0, "", NO_LINKS)] * len(texts)
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        piece = self.second_bytes.__getitem__
        whole = [i for i, t in enumerate(texts) if t and b"".join(map(piece, second[i])) == b" " + t.encode()]
        if not whole:
            return found
        sides = [[self.first.encode_ordinary(" " + texts[i]) for i in whole], [second[i] for i in whole]]
        (a, b), counts = map(_flat, sides), [np.array([*map(len, side)]) for side in sides]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b))]
        marked = np.zeros((2, ends[0][-1] + 1), bool)
        for mark, end in zip(marked, ends):
            mark[end] = True
        last_a, last_b = marked[1][ends[0]], marked[0][ends[1]]
        stops_a, stops_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        links = (b[last_b] << 16 | a[last_a]).astype(np.int32)
        # In writing, the first tokens of a group stand before its second ones.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], stops_b])[np.cumsum(last_a) - last_a]] = a + LIMIT * last_a
        order[np.arange(len(b)) + stops_a[np.cumsum(last_b) - last_b]] = b + 2 * LIMIT * last_b
        text_ends = [np.cumsum(c) for c in counts]
        group_ends = np.searchsorted(stops_a, text_ends[0], side="right").tolist()
        tokens, at, group = order.tolist(), 0, 0
        for i, n_a, n_b, end, stop in zip(whole, *(c.tolist() for c in counts), group_ends, sum(text_ends).tolist()):
            written = b"".join(map(self.written.__getitem__, tokens[at:stop]))[:-1]
            found[i] = n_a, n_b, end - group, hashlib.sha256(written).hexdigest(), np.sort(links[group:end])
            at, group = stop, end
        return found


def batches_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and ends of runs of texts that hold about ``BATCH_BYTES`` together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BATCH_BYTES
    starts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(starts, starts[1:]) if a < b)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Arrays of equal length as one zstd frame; the first is sorted and stored by its steps."""
    steps = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    return zstandard.compress(b"".join(c.tobytes() for c in (steps, *columns[1:])), 1)


def unpack(packed: bytes, *kinds: str) -> list[np.ndarray]:
    """The arrays that ``pack`` was given, of these types."""
    raw, columns, start = zstandard.decompress(packed), [], 0
    count = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    for kind in kinds:
        columns.append(np.frombuffer(raw, kind, count, start))
        start += columns[-1].nbytes
    return [np.cumsum(columns[0], dtype=kinds[0]), *columns[1:]]


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of keys and counts with a heap, adding up the counts of equal keys."""
    streams = [zip(keys.tolist(), counts.tolist()) for keys, counts in runs]
    merged = [(key, sum(map(itemgetter(1), same))) for key, same in groupby(heapq.merge(*streams), itemgetter(0))]
    return np.array([k for k, _ in merged], np.int32), np.array([n for _, n in merged], np.int64)


def _encode(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """A row per document with its packed links, and a row per task and part with a run of counted links."""
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), pieces.read()))
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                        ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        total = (NO_LINKS, np.empty(0, np.int64))
        for batch in batches:
            for start, end in batches_of(batch["text"]):
                part = batch.slice(start, end - start)
                found = aligner.align(part["text"].to_pylist())
                links = np.concatenate([NO_LINKS, *(f[4] for f in found)])
                total = _counted(np.concatenate([total[0], links]), np.concatenate([total[1], np.ones(len(links), np.int64)]))
                n_a, n_b, n_groups, hashes, _ = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(found), pa.int32()), part["doc_id"], *map(pa.array, (n_a, n_b, n_groups)),
                     pa.array(hashes, pa.string()), pa.array([pack(f[4]) for f in found], pa.binary())], schema=schema)
        radix = (total[0] >> 16) % PARTS
        runs = [pack(*(c[radix == p] for c in total)) for p in range(PARTS)] if len(radix) else []
        empty = [pa.nulls(len(runs), t) for t in schema.types[1:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(runs)), pa.int32()), *empty, pa.array(runs, pa.binary())], schema=schema)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count all links of some parts, and mark the largest count of each second id."""
    total, waiting = (NO_LINKS, np.empty(0, np.int64)), []
    for batch in batches:
        for packed in batch["links"]:
            waiting.append(unpack(packed.as_py(), "<i4", "<i8"))
            if len(waiting) == FAN_IN:
                total, waiting = merge_runs([total, *waiting]), []
    keys, counts = merge_runs([total, *waiting])
    starts = np.flatnonzero(np.diff(keys >> 16, prepend=-1))
    most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys))) if len(keys) else counts
    yield pa.RecordBatch.from_arrays([pa.array([pack(keys, counts, (counts == most).astype(np.int8))])], ["links"])


def align_tokenizers(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Per document: tokens of both kinds, groups, links, the sum of the links' weights, and the links that are best.

    ``ranks_file`` holds a byte-level vocabulary as ranks, ``pieces_file`` a sentencepiece model; the texts are
    encoded with a blank before them.  A link is best if no other link of its second id has a larger weight.
    ``groups_sha256`` hashes the groups, written like ``a1,a2|b1;a3|b2,b3``; it is empty for texts without tokens.
    """
    encoded = _encode(docs, ranks_file, pieces_file)
    runs = encoded.where("part is not null").select("part", "links").repartition(PARTS, "part")
    counted = [unpack(r["links"], "<i4", "<i8", "i1") for r in runs.select("links").mapInArrow(_count, "links binary").collect()]
    keys, counts, best = (np.concatenate(c) for c in zip((NO_LINKS, NO_LINKS, NO_LINKS), *counted))
    order = np.argsort(keys)
    weights = docs.sparkSession.sparkContext.broadcast((keys[order], counts[order], best[order]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = weights.value
        for batch in batches:
            at = [np.searchsorted(keys, unpack(packed.as_py(), "<i4")[0]) for packed in batch["links"]]
            sums = [[len(a) for a in at], [int(best[a].sum()) for a in at], [int(counts[a].sum()) for a in at]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups")), *(pa.array(s, pa.int64()) for s in sums),
                 batch["groups_sha256"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return encoded.where("part is null").drop("part").mapInArrow(weigh, RESULT)
