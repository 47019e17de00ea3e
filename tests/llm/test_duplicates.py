"""Passage dedup, near-duplicate groups and components against brute force."""

import numpy as np

from cinestar.llm import blocks
from cinestar.llm.components import components
from cinestar.llm.jaccard_join import link_documents
from cinestar.llm.substring_dedup import remove_copied_passages


def words(text):
    return (text or "").encode().split()


def test_passages_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(blocks.block_count, "__defaults__", (4000,))
    got = {r.doc_id: r for r in remove_copied_passages(docs).collect()}
    first = {}
    for doc_id, text in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 12):
            if first.setdefault(tuple(own[i:i + 13]), doc_id) < doc_id:
                gone.update(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(own), len(gone), kept)
        covered = set()
        for f in got[doc_id].factors:
            source = words(dict(rows)[f.source])
            assert f.length >= 13 and f.source < doc_id
            assert own[f.start:f.start + f.length] == source[f.source_start:f.source_start + f.length]
            covered.update(range(f.start, f.start + f.length))
        assert covered == gone
    assert len(got) == len(rows) and any(r.n_removed for r in got.values())


def test_groups_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(blocks.block_count, "__defaults__", (4000,))
    sets, group = {}, {i: i for i, _ in rows}
    for doc_id, text in rows:
        own = words((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i, _ in rows}
    assert any(i != g for i, g in group.items())


def test_slots_keep_order_and_range():
    rng = np.random.default_rng(3)
    keys = np.sort(np.concatenate([rng.integers(0, 1 << 64, 100_000, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)]))
    for count in (1, 7, 64, 1_000_003):
        slots = blocks.slots_of(keys, count)
        assert (slots[1:] >= slots[:-1]).all() and len(np.unique(slots)) > 0.999 * len(keys)
        assert ((slots >> np.uint64(32)).astype(np.int64) == blocks.range_of(keys, count)).all()


def test_repeated_rows_share_a_group(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    assert {r.component_id for r in link_documents(docs).collect()} == {7}
    assert [r.n_removed for r in remove_copied_passages(docs).collect()] == [0, 0, 0]


def test_documents_without_id_are_no_source(spark):
    """Invented passages: one that a document without id shares with another, and one that only such documents hold."""
    shared, own = (" ".join(f"{mark}{i}" for i in range(15)) for mark in "ab")
    docs = spark.createDataFrame([(None, f"{shared} {own}"), (4, shared), (None, own)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_copied_passages(docs).collect()), key=str)
    assert got == [(4, 15, 0), (None, 15, 0), (None, 30, 15)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(3, i) for i in range(50, 60)] + [(5, 5), (None, 1)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 20 for i in range(20, 41)} | {i: 3 for i in [3, *range(50, 60)]}


def test_empty_table(no_docs):
    assert remove_copied_passages(no_docs).collect() == [] and link_documents(no_docs).collect() == []
