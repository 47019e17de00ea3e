"""Byte-level BPE encoding and decoding with a segment tree over adjacent pair ranks.

A text is cut into words by the tokenizer's pattern.  Over each word's symbols
stands a segment tree whose leaves hold the merge rank of each symbol with its
right neighbour; the root gives the leftmost pair of lowest rank.  Merging it
changes three leaves, so the tree is mended in logarithmic time, until no pair
can merge.  Words of similar length are merged together, one tree per row of an
array; very long ones each get a tree of their own.  Every task keeps the ids
of the words it has met, up to ``REMEMBERED`` words.

Cases: a null or empty text has no tokens and decodes to the empty text; special
tokens written in a text become their own ids, as the tokenizers library does it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

REMEMBERED = 300_000
ROW_LIMIT = 64
_WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NONE = np.int32(2**31 - 1)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """A byte-level BPE tokenizer read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without prefix space and normalizer is supported")
        symbols, vocab = _byte_symbols(), model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(symbols[c] for c in t) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_ends = np.cumsum([0] + [len(t) for t in table])
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.by_pair = dict(zip(keys.tolist(), range(len(keys))))
        self.word = regex.compile(_WORD)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes (a power of two), one segment tree per row."""
        n = len(words)
        sizes = np.array([len(w) for w in words])
        ids = np.full((n, width + 1), -1, np.int32)
        ids[:, :width][np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = after - 2
        leaf = lambda rank, at: np.where(rank == _NONE, _NONE, rank * width + at).astype(np.int32)
        tree = np.full((n, 2 * width), _NONE, np.int32)
        tree[:, width:] = leaf(self._rank(ids[:, :width], ids[:, 1:]), np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            follower = np.minimum(after[row, gone], width)
            ids[row, at], ids[row, gone] = self.merged[rank], -1
            after[row, at] = follower
            before[row, follower] = at
            leader = before[row, at]
            first = leader < 0
            leader = np.where(first, at, leader)
            tree[row, width + gone] = _NONE
            tree[row, width + at] = leaf(self._rank(ids[row, at], ids[row, follower]), at)
            tree[row, width + leader] = np.where(first, tree[row, width + at], leaf(self._rank(ids[row, leader], ids[row, at]), leader))
            for node in (gone, at, leader):
                node = width + node
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] != _NONE]
        alive = ids[:, :width] >= 0
        ends = (np.cumsum(alive.sum(1)) * 4).tolist()
        whole = ids[:, :width][alive].astype("<u4").tobytes()
        return [whole[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one long word with a segment tree of its own."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, width = len(ids), 1 << (len(ids) - 1).bit_length()
        none, by_pair = (1 << 62), self.by_pair
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def leaf(i: int) -> int:
            rank = by_pair.get(ids[i] << 32 | ids[after[i]]) if after[i] < n else None
            return none if rank is None else rank * width + i

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value

        merged = self.merged.tolist()
        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone], after[at] = merged[rank], -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            put(gone, none)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Merge words that aren't known yet."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            size = len(word.encode())
            by_width.setdefault(max(2, 1 << (size - 1).bit_length()), []).append(word)
        for width, group in by_width.items():
            raw = [w.encode() for w in group]
            self.known.update(zip(group, self._merge_rows(raw, width) if width <= ROW_LIMIT else map(self._merge_long, raw)))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            if self.specials and any(s in text for s in self.special):
                parts = self.specials.split(text)
                cut.append([self.word.findall(p) if i % 2 == 0 else p for i, p in enumerate(parts)])
            else:
                cut.append([self.word.findall(text)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({w for parts in cut for words in parts[::2] for w in words}.difference(self.known))
        get, special = self.known.__getitem__, {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        return [b"".join(special[p] if i % 2 else b"".join(map(get, p)) for i, p in enumerate(parts)) for parts in cut]

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; bytes that aren't UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4")
        starts, sizes = self.token_ends[ids], self.token_ends[ids + 1] - self.token_ends[ids]
        stops = np.cumsum(sizes)
        if not len(ids):
            return ""
        at = np.arange(stops[-1]) + np.repeat(starts - stops + sizes, sizes)
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``token_ids`` (packed, see ``ByteBpe.encode``) and ``decoded_text``.

    The tokenizer file is read once on the machine that plans the job and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = tokenizer.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                    ["doc_id", "token_ids", "decoded_text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids binary, decoded_text string")
