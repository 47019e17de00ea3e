"""Score texts with context-tree weighting over bytes, beside a smoothed word-frequency score.

Every byte is eight binary decisions.  For each decision and each context of up
to ``DEPTH`` preceding bytes the training texts give counts of zeros and ones and
so a Krichevsky-Trofimov estimate.  A node of the context tree weighs its own
estimate against those of its longer contexts by how well each explains the
training texts, so a byte's probability mixes all depths from 0 to ``DEPTH``.

The counts of contexts up to two bytes form one small table (at most 256^3 entries,
whatever the corpus); longer contexts form independent subtrees, which are built
in parallel.  Blocks of documents ask for the words and byte runs they hold, so
each travels once per block.  Byte runs that occur only outside training have a
count of 0 and get their probability from the shorter contexts.

Texts are scored with A-Z lower-cased, from an empty context to an end mark.
Cases: a null or empty text is its end mark alone; without training texts every
count is 0, and bytes cost 8 bits each; rows that share a doc_id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm import blocks as B
from cinestar.llm.words import chunks, hash_words, mix

DEPTH = 5
SCORES = ("doc_id long, training boolean, n_bytes long, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double, bits_per_byte double")
BLOCK_BYTES = 16 << 20
_GRAMS = "part long, keys array<long>, vals array<long>"
#: Values for the keys that a block sent to a range, in their order.
_REPLIES = "block long, range long, vals array<long>, sums array<long>"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = mix(np.array([0xE4D], np.uint64))[0]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5."""
    shift = np.zeros_like(x)
    for i in range(6):
        shift += np.log(x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all of a node's training decisions."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _mixed(contexts: list[np.ndarray], bit: np.ndarray, counts: np.ndarray, top: np.ndarray | None) -> np.ndarray:
    """Probability of each entry's ``bit``, mixed over ``contexts`` from short to long.

    ``contexts`` name each entry's node at every depth.  ``top`` replaces the estimate of the shortest.
    """
    levels = []
    for context in contexts:
        names, node = np.unique(context, return_inverse=True)
        ones = np.bincount(node, counts * bit, len(names))
        zeros = np.bincount(node, counts * (1 - bit), len(names))
        levels.append((node, zeros, ones, _evidence(zeros, ones)))
    weight, below = [], None
    for depth in range(len(levels) - 1, -1, -1):
        node, _, _, own = levels[depth]
        if below is None:
            weight.append(np.ones(len(own)))
            whole = own
        else:
            child, value = below
            first = np.unique(child, return_index=True)[1]
            split = np.bincount(node[first], value, len(own))
            whole = np.logaddexp(own, split) - np.log(2)
            weight.append(np.exp(own - np.log(2) - whole))
        below = (node, whole)
    chance = None
    for depth, share in zip(range(len(levels) - 1, -1, -1), weight):
        node, zeros, ones, _ = levels[depth]
        own = (np.where(bit, ones[node], zeros[node]) + 0.5) / (zeros[node] + ones[node] + 1)
        if depth == 0 and top is not None:
            own = top
        chance = own if chance is None else share[node] * own + (1 - share[node]) * chance
    return chance


def _decisions(symbol: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight decisions: the node in the byte's binary tree, and the bit."""
    for level in range(8):
        yield (1 << level) | (symbol >> (8 - level)), (symbol >> (7 - level)) & 1


def short_contexts(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a 1 at every decision, mixed over contexts of 0, 1 and 2 bytes.

    ``runs`` are three bytes each, oldest first.  Returns the row of each pair of preceding bytes
    and the rows, one column per decision: one for each pair seen, and one per last byte for the others.
    """
    pairs, row = np.unique(runs >> 8, return_inverse=True)
    last = pairs & 255
    counted = np.zeros((2, len(pairs), 256))
    for node, bit in _decisions(runs & 255):
        np.add.at(counted, (bit, row, node), counts)
    after_one = np.zeros((2, 256, 256))
    np.add.at(after_one, (slice(None), last), counted)
    split = np.zeros((256, 256))
    np.add.at(split, last, _evidence(*counted))
    chance = lambda n: (n[1] + 0.5) / (n.sum(0) + 1)
    own = _evidence(*after_one)
    whole = np.logaddexp(own, split) - np.log(2)
    share = np.exp(own - np.log(2) - whole)
    overall = after_one.sum(1)
    own = _evidence(*overall)
    top = np.exp(own - np.logaddexp(own, whole.sum(0)))
    rows = np.concatenate([chance(counted), np.full((256, 256), 0.5)])
    of = np.concatenate([last, np.arange(256)])
    rows = share[of] * chance(after_one)[of] + (1 - share[of]) * rows
    rows = top * chance(overall) + (1 - top) * rows
    index = len(pairs) + (np.arange(65536, dtype=np.int32) & 255)
    index[pairs] = np.arange(len(pairs))
    return index, rows.astype(np.float32)


def long_contexts(runs: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log10 probability of the last byte of each run of ``DEPTH`` + 1 bytes, given those before it."""
    symbol = runs & 255
    past = [(runs >> (8 * i)) & 255 for i in range(1, DEPTH + 1)]
    index, rows = short
    row = index[(past[1] << 8) | past[0]]
    total = np.zeros(len(runs))
    for node, bit in _decisions(symbol):
        context = (past[0] << 16) | (past[1] << 8) | node
        contexts = [context]
        for i, byte in enumerate(past[2:]):
            contexts.append(contexts[-1] | (byte << (24 + 8 * i)))
        one = rows[row, node].astype(np.float64)
        total += np.log10(_mixed(contexts, bit, counts, np.where(bit, one, 1 - one)))
    return total


def byte_runs(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` bytes that end at each byte and end mark, and where each text's runs begin."""
    pad = bytes(length - 1)
    data = _LOWER[np.frombuffer(pad + b"".join((t or b"") + b"\0" + pad for t in texts), np.uint8)].astype(np.int64)
    runs = np.zeros(len(data) - length + 1, np.int64)
    for j in range(length):
        runs = (runs << 8) | data[j:len(runs) + j]
    sizes = np.array([len(t or b"") + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(np.arange(len(texts)) * (length - 1), sizes)
    return runs[at], starts


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sums of their counts."""
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(all_keys)
    starts = B.runs(all_keys[order])
    return all_keys[order][starts], np.add.reduceat(all_counts[order], starts) if len(starts) else all_counts


def _unmix(values: np.ndarray) -> np.ndarray:
    """Inverse of ``words.mix``."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x ^= x >> np.uint64(33)
    x *= np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


class _Slots:
    """Looks up many keys in a sorted array: a direct table first, a search for the rest."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint64(64 - max(4, len(keys).bit_length() + 2))
        self.table = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[self._slot(keys)]
        rest = np.flatnonzero(self.keys[at] != keys)
        at[rest] = np.searchsorted(self.keys, keys[rest])
        return at


def _short_table(docs: DataFrame, training: Column) -> tuple[np.ndarray, np.ndarray]:
    """``short_contexts`` of the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [np.unique(byte_runs(texts[a:b], 3)[0], return_counts=True) for a, b in chunks(texts)]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _counted(*zip(*found)))), ["run", "n"])

    rows = (docs.where(training).select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow())
    return short_contexts(rows["run"].to_numpy(), rows["n"].to_numpy().astype(np.float64))


def score_texts(docs: DataFrame, training: Callable[[Column], Column]) -> DataFrame:
    """Score every text; ``training(doc_id)`` is true for the documents to learn from.

    ``score`` is the log10 probability of the text under the context tree, ``base_score`` that of its words
    under add-one smoothed word frequencies, with one end token per text.
    """
    count = B.block_count(docs, BLOCK_BYTES)
    spark = docs.sparkSession
    short = spark.sparkContext.broadcast(_short_table(docs, training(F.col("doc_id"))))
    groups = B.in_blocks(docs, count).withColumn("training", training(F.col("doc_id"))).groupBy("block")

    def parts(table: pa.Table) -> Iterator[tuple[pa.Table, list, np.ndarray]]:
        texts = table["text"].to_pylist()
        for a, b in chunks(texts):
            yield table.slice(a, b - a), texts[a:b], table["training"].slice(a, b - a).to_numpy()

    def word_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The block's distinct words in order, and how often training texts hold them."""
        keys, counts = [], []
        for _, texts, learn in parts(table):
            found = hash_words(texts, fold=True)
            names, n = _counted([found.hashes, np.array([_END])], [learn[found.text_of()].astype(np.int64), np.array([learn.sum()])])
            keys.append(names)
            counts.append(n)
        return _counted(keys, counts)

    def run_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The block's distinct byte runs in the order of their mixed values, and their training counts."""
        keys, counts = [], []
        for _, texts, learn in parts(table):
            for some, weight in ((learn, 1), (~learn, 0)):
                chosen = [t for t, s in zip(texts, some) if s]
                if chosen:
                    found, n = np.unique(byte_runs(chosen, DEPTH + 1)[0], return_counts=True)
                    keys.append(found)
                    counts.append(n * weight)
        names, total = _counted(keys, counts)
        names = mix(names.view(np.uint64))
        order = np.argsort(names)
        return names[order], total[order]

    def words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return B.entries(key[0].as_py(), *word_counts(table), count)

    def grams(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return B.entries(key[0].as_py(), *run_counts(table), count)

    def replies(asked: pa.Table, keys: np.ndarray, vals: np.ndarray, sums: list[int]) -> pa.Table:
        ends = np.cumsum([len(k) for k in asked["keys"]])
        return pa.table({"block": asked["block"], "range": asked["range"],
                         "vals": B.lists(vals[np.searchsorted(keys, B.flat(asked["keys"], np.uint64))], ends),
                         "sums": pa.array([sums] * len(ends), pa.list_(pa.int64()))})

    def summed(table: pa.Table) -> pa.Table:
        keys, vals = _counted([B.flat(table["keys"], np.uint64)], [B.flat(table["vals"])])
        return replies(table, keys, vals, [int(vals.sum()), int(np.count_nonzero(vals))])

    def packed(part: np.ndarray, keys: np.ndarray, vals: np.ndarray) -> pa.Table:
        order = np.argsort(part, kind="stable")
        names, sizes = np.unique(part, return_counts=True)
        ends = np.cumsum(sizes)
        return pa.table({"part": names.astype(np.int64), "keys": B.lists(keys[order], ends), "vals": B.lists(vals[order], ends)})

    def by_context(table: pa.Table) -> pa.Table:
        keys, vals = _counted([B.flat(table["keys"], np.uint64)], [B.flat(table["vals"])])
        runs = _unmix(keys)
        return packed(mix((runs >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(4 * count), runs, vals)

    def weigh(table: pa.Table) -> pa.Table:
        runs, counts = B.flat(table["keys"]), B.flat(table["vals"])
        found = long_contexts(runs, counts.astype(np.float64), short.value)
        keys = mix(runs.view(np.uint64))
        return packed(B.range_of(keys, count), keys, found.astype(np.float32).view(np.int32).astype(np.int64))

    def reply(asked: pa.Table, known: pa.Table) -> pa.Table:
        return replies(asked, *B.lookup(known), [])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = answers["kind"].to_numpy(zero_copy_only=False)
        about_words, about_runs = (answers.filter(pa.array(kinds == k)).sort_by("range") for k in ("word", "run"))
        (names, _), (runs, _) = word_counts(table), run_counts(table)
        counts, chances = B.flat(about_words["vals"]), B.flat(about_runs["vals"]).astype(np.int32).view(np.float32).astype(np.float64)
        tokens, distinct = B.flat(about_words["sums"]).reshape(-1, 2).sum(0).tolist()
        names_at, runs_at = _Slots(names), _Slots(runs)
        end = counts[np.searchsorted(names, _END)]
        out = []
        for part, texts, learn in parts(table):
            found = hash_words(texts, fold=True)
            seen = counts[names_at.find(found.hashes)]
            over = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[found.offsets])
            keys, starts = byte_runs(texts, DEPTH + 1)
            values = chances[runs_at.find(mix(keys.view(np.uint64)))]
            total = np.add.reduceat(values, starts[:-1])
            size = np.diff(starts)
            n_tokens = np.diff(found.offsets) + 1
            base = over(np.log10(seen + 1.0)) + np.log10(end + 1.0) - n_tokens * np.log10(tokens + distinct + 1.0)
            out.append(pa.table({
                "doc_id": part["doc_id"], "training": learn, "n_bytes": size - 1, "n_tokens": n_tokens,
                "n_known": over(seen > 0) + (end > 0), "train_tokens": np.full(len(texts), tokens), "base_score": base,
                "score": total, "bits_per_byte": -total / np.log10(2) / size}))
        return pa.concat_tables(out)

    sent_words, sent_grams = groups.applyInArrow(words, B.ENTRIES), groups.applyInArrow(grams, B.ENTRIES)
    weighed = sent_grams.groupBy("range").applyInArrow(by_context, _GRAMS).groupBy("part").applyInArrow(weigh, _GRAMS)
    chances = sent_grams.groupBy("range").cogroup(weighed.groupBy("part")).applyInArrow(reply, _REPLIES)
    counts = sent_words.groupBy("range").applyInArrow(summed, _REPLIES)
    notes = counts.withColumn("kind", F.lit("word")).unionByName(chances.withColumn("kind", F.lit("run")))
    return groups.cogroup(notes.groupBy("block")).applyInArrow(score, SCORES)
