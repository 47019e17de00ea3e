"""Quality, toxicity and language-model scores."""

import math
import random
from collections import Counter

import numpy as np

from cinestar.llm import context_tree
from cinestar.llm.quality import score_quality
from cinestar.llm.toxicity import score_toxicity


def test_classifiers_on_held_out_texts(spark, no_docs):
    """Invented texts: every fourth is marked toxic by made-up words, every third is of bad quality."""
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioustrn") for _ in range(5)) for _ in range(200)]
    texts, marks = [], []
    for i in range(600):
        bad, toxic = i % 3 == 0, i % 4 == 0
        own = [rng.choice(words) for _ in range(40)] if not bad else [rng.choice(words)] * 40
        own += [rng.choice(["zzgrub", "vilxen", "morbag"])] * 2 if toxic else []
        texts.append((i, " ".join(own)))
        marks.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*marks, (5, None, None)], "doc_id long, quality int, toxic int")
    learn = lambda doc_id: doc_id % 5 != 0
    for score, column in ((score_quality, 1), (score_toxicity, 2)):
        got = {r.doc_id: r.score for r in score(docs, labels, learn).collect()}
        assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
        assert np.mean([(got[i] >= 0.5) == m[column] for i, m in enumerate(marks) if i % 5 == 0]) > 0.95
        assert score(no_docs, labels, learn).collect() == []
        assert len(score(docs, labels.where("doc_id < 0"), learn).collect()) == 602


def test_next_byte_chances_sum_to_one():
    texts = [b"abracadabra aab" * 3, b"banana", None]
    runs, counts = np.unique(context_tree.byte_runs(texts, context_tree.DEPTH + 1)[0], return_counts=True)
    short = context_tree.short_contexts(*(lambda r, n: (r, n.astype(float)))(*np.unique(context_tree.byte_runs(texts, 3)[0], return_counts=True)))
    for context in (int(runs[5]) >> 8, 0x7A7A7A7A7A, 0x6161627A7A):
        names, at = np.unique(np.concatenate([runs, (context << 8) | np.arange(256)]), return_inverse=True)
        chances = context_tree.long_contexts(names, np.bincount(at, np.concatenate([counts, np.zeros(256)])), short)
        assert math.isclose((10 ** chances[at[len(runs):]]).sum(), 1, rel_tol=1e-6)


def test_word_scores_match_brute_force(docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 5000)
    learn = lambda doc_id: doc_id % 7 != 2
    got = {r.doc_id: r for r in context_tree.score_texts(docs, learn).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
    assert context_tree.score_texts(no_docs, learn).collect() == []
    assert len(context_tree.score_texts(docs, lambda doc_id: doc_id < 0).collect()) == len(rows)
