"""Text quality by a generalised additive model with pairwise interactions.

Each feature is cut into bins by quantiles.  Boosting goes through the features in turns: a shallow tree
fits the current residuals over the bins of one feature and is added, damped, to that feature's lookup
table.  Then the pairs of features whose joint bins explain most of what is left get tables of their own in
the same way.  A score is a sum of table entries, so each table can be read as the effect of its feature.

The model is fitted on a sample of at most ``rows`` labelled documents; scoring covers every document.
Cases: null and empty texts have features of 0 and get a score like all others; without training rows, or with
only one label among them, every score is the share of that label, or 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.labelled import labelled_sample
from cinestar.llm.words import chunks, hash_words

FEATURES = ["log_words", "word_length", "longest_word", "distinct_words", "distinct_triples", "top_word", "upper", "lower",
            "digits", "stops", "marks", "symbols", "non_ascii", "blanks", "word_end_marks", "repeated_lines"]
BINS, COARSE = 32, 8
_CLASSES = np.zeros((256, 8))
for _column, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:", b"!?", b"#$%&*+/<=>@\\^_`{|}~", range(128, 256), b" \t\n\r")):
    _CLASSES[list(_bytes), _column] = 1


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    out = np.zeros((len(texts), len(FEATURES)))
    for a, b in chunks(texts):
        words = hash_words(texts[a:b], fold=True)
        triples, at = words.windows(3)
        cuts = np.searchsorted(at, words.offsets)
        lengths = words.ends - words.starts
        marked = np.isin(words.data[np.maximum(words.ends - 1, 0)], np.frombuffer(b"!?#$%&*+/<=>@\\^_`{|}~", np.uint8))
        for i in range(a, b):
            text = texts[i] or b""
            first, last = words.offsets[i - a], words.offsets[i - a + 1]
            if first == last:
                continue
            n, size = last - first, lengths[first:last]
            _, counts = np.unique(words.hashes[first:last], return_counts=True)
            own = triples[cuts[i - a]:cuts[i - a + 1]]
            lines = text.split(b"\n")
            shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / len(text)
            out[i] = [np.log1p(n), size.mean(), size.max(), len(counts) / n, len(np.unique(own)) / len(own) if len(own) else 1,
                      counts.max() / n, *shares, marked[first:last].mean(), 1 - len(set(lines)) / len(lines)]
    return out


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of features."""

    cuts: list[np.ndarray]
    intercept: float = 0.0
    singles: np.ndarray = field(default_factory=lambda: np.empty(0))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Bin of each feature; one column per feature."""
        return np.stack([np.searchsorted(c, rows[:, j], side="right") for j, c in enumerate(self.cuts)], 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = self.bins(rows)
        total = self.intercept + self.singles[np.arange(at.shape[1]), at].sum(1)
        for (i, j), table in self.pairs.items():
            total += table[at[:, i] * COARSE // BINS, at[:, j] * COARSE // BINS]
        return _chance(total)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step per bin of the best tree with up to ``leaves`` leaves over ordered bins."""
    edges = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    value = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    for _ in range(leaves - 1):
        best = max(((value(a, c) + value(c, b) - value(a, b), c) for a, b in zip(edges, edges[1:]) for c in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        edges = sorted({*edges, best[1]})
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (w[b] - w[a] + 1)) for a, b in zip(edges, edges[1:])])


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, pair_count: int = 6, rate: float = 0.2) -> AdditiveModel:
    """Fit the model by cyclic boosting."""
    width = rows.shape[1]
    model = AdditiveModel([np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.empty(0) for j in range(width)])
    model.singles = np.zeros((width, BINS))
    share = labels.mean() if len(labels) else 0.5
    model.intercept = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if share in (0, 1) or not len(labels):
        return model
    at, total = model.bins(rows), np.full(len(rows), model.intercept)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(total)
        return np.bincount(cell, labels - chance, size), np.bincount(cell, chance * (1 - chance), size)

    for _ in range(rounds):
        for j in range(width):
            step = rate * _tree(*sums(at[:, j], BINS))
            model.singles[j] += step
            total += step[at[:, j]]
    coarse = at * COARSE // BINS
    cells = {(i, j): coarse[:, i] * COARSE + coarse[:, j] for i in range(width) for j in range(i)}
    gain = {}
    for pair, cell in cells.items():
        gradient, weight = sums(cell, COARSE * COARSE)
        gain[pair] = (gradient**2 / (weight + 1)).sum()
    for pair in sorted(gain, key=gain.get, reverse=True)[:pair_count]:
        model.pairs[pair] = np.zeros((COARSE, COARSE))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            gradient, weight = (x.reshape(COARSE, COARSE) for x in sums(cells[pair], COARSE * COARSE))
            # A tree of depth two: the best cut of the first feature, then one of the second on either side.
            top = min((c for c in range(1, COARSE)), key=lambda c: -sum(
                x.sum() ** 2 / (w.sum() + 1) for x, w in ((gradient[:c], weight[:c]), (gradient[c:], weight[c:]))))
            step = np.concatenate([np.tile(_tree(gradient[s].sum(0), weight[s].sum(0), 2), (s.stop - s.start, 1))
                                   for s in (slice(0, top), slice(top, COARSE))]) * rate
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = features(batch["text"].cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(found), pa.list_(pa.float64()))], ["label", "features"])


def score_quality(docs: DataFrame, labels: DataFrame, training: Callable[[Column], Column], rows: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every document."""
    sample = labelled_sample(docs, labels, "quality", training, rows).mapInArrow(_featured, "label int, features array<double>").toArrow()
    table = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(table.T)  # rows arrive in any order, and sums of floats depend on it
    model = fit(table[order], sample["label"].to_numpy().astype(float)[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(features(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")
