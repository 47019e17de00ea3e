"""Remove passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The reference is every document with a smaller id.  Each block of documents is
indexed by its word windows, and every block is factored against the index of
all blocks: a factor starts at the first place of its window in the earliest
document that holds it, and runs on while the text goes on as that document does.
Where it ends, the next window is looked up afresh, so no copied window is missed
at a boundary, and factors may overlap.  A window that stands in its source more
than once also ends the factor before it, unless it follows there at its first place.
Factors have at least ``window`` words; they are duplicates, and every word they cover goes.

Two exchanges keep the index small.  Windows that are equal contain the same
smallest five-word shingle, so blocks first exchange only these anchors (about
one word in five), and then only windows whose anchor another block also holds.
A block sends nothing to ranges of the key space in which it has no key.

Cases: null and empty texts have no words; a text shorter than ``window`` words
keeps all of them; copies within one document stay; rows that share a doc_id
count as one document; rows without doc_id come after all others, and nothing is
copied from them; an empty table gives an empty result; further columns are ignored.  Equality of windows is equality of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinestar.llm import blocks as B
from cinestar.llm.words import Words, chunks, hash_words, joined

ANCHOR = 5
RESULT = ("doc_id long, n_words long, n_removed long, kept_text string, "
          "factors array<struct<start:long,length:long,source:long,source_start:long>>")
_PLACES = ", places array<int>"
#: Stands for the id of documents without one.
_LAST = np.iinfo(np.int64).max


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` neighbours."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:len(out) - width], out[width:])
        width *= 2
    return np.minimum(out[:len(values) - size + 1], out[size - width:]) if size > width else out


def _read(table: pa.Table) -> tuple[np.ndarray, list, list[tuple[int, int]]]:
    """A block's ids and texts in ascending order of id, and chunks of them."""
    table = pa.table({"doc_id": table["doc_id"].fill_null(_LAST), "text": table["text"]}).sort_by("doc_id")
    ids, texts = table["doc_id"].to_numpy(), table["text"].to_pylist()
    return ids, texts, list(chunks(texts))


def _anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows: hash, index of the first word, anchor."""
    shingle = min(ANCHOR, window)
    hashes, at = words.windows(window)
    if not len(at):
        return hashes, at, hashes
    grams = np.zeros(len(words.hashes), np.uint64)
    values, where = words.windows(shingle)
    grams[where] = values
    return hashes, at, _sliding_min(grams, window - shingle + 1)[at]


def _places(words: Words, at: np.ndarray) -> np.ndarray:
    """Place of the words ``at`` in their own texts."""
    return at - words.offsets[words.text_of()[at]]


def _sent(table: pa.Table) -> pa.Table:
    """The entries of a block without those for ranges in which it has no key."""
    return table.filter(pc.greater(pc.list_value_length(table["keys"]), 0))


def _earliest(table: pa.Table) -> pa.Table:
    """Answer blocks with the earliest document, and the place in it, of windows that an earlier block's document holds."""
    keys, owners, places = B.flat(table["keys"], np.uint64), B.flat(table["vals"]), B.flat(table["places"])
    senders = np.repeat(table["block"].to_numpy(), pc.list_value_length(table["keys"]).to_numpy())
    order = np.lexsort((owners, keys))
    keys, owners, places, senders = keys[order], owners[order], places[order], senders[order]
    starts = B.runs(keys)
    first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    copied = np.flatnonzero(owners[first] < owners)
    copied = copied[np.argsort(senders[copied], kind="stable")]
    who, sizes = np.unique(senders[copied], return_counts=True)
    ends, source = np.cumsum(sizes), first[copied]
    return pa.table({"block": who, "keys": B.lists(keys[copied], ends), "vals": B.lists(owners[source], ends),
                     "places": B.lists(places[source].astype(np.int32), ends)})


def remove_copied_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document: word counts, the kept words joined by one space, and the copied factors.

    ``factors`` lists start and length in words, the earlier document copied from, and where the copy starts there.
    """
    count = B.block_count(docs)
    dealt = B.in_blocks(docs, count)

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, texts, parts = _read(table)
        found = [np.unique(_anchored(hash_words(texts[a:b]), window)[2]) for a, b in parts]
        keys = np.unique(np.concatenate(found))
        return _sent(B.entries(key[0].as_py(), keys, None, count))

    def shared(keys, vals):
        starts = B.runs(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        return np.repeat(sizes > 1, sizes), None

    def firsts(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts, parts = _read(table)
        known, _ = B.lookup(answers)
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for a, b in parts:
            words = hash_words(texts[a:b])
            hashes, at, anchor = _anchored(words, window)
            there = B.find(known, anchor)[1]
            found.append((hashes[there], ids[a:b][words.text_of()[at[there]]], _places(words, at[there])))
        hashes, owners, places = (np.concatenate(x) for x in zip(*found))
        keys, first = np.unique(hashes, return_index=True)
        ends = np.searchsorted(B.range_of(keys, count), np.arange(count), side="right")
        return _sent(B.entries(key[0].as_py(), keys, owners[first].astype(np.int64), count)
                     .append_column("places", B.lists(places[first].astype(np.int32), ends)))

    def factor(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts, parts = _read(table)
        far = B.flat(answers["keys"], np.uint64)
        order = np.argsort(far)
        far, far_source, far_place = far[order], B.flat(answers["vals"])[order], B.flat(answers["places"])[order]
        parsed = [hash_words(texts[a:b]) for a, b in parts]
        views = [w.windows(window) for w in parsed]
        local, first = np.unique(np.concatenate([v[0] for v in views]), return_index=True)
        owners = np.concatenate([ids[a:b][w.text_of()[v[1]]] for (a, b), w, v in zip(parts, parsed, views)])[first]
        places = np.concatenate([_places(w, v[1]) for w, v in zip(parsed, views)])[first]
        out = []
        for (a, b), words, (hashes, at) in zip(parts, parsed, views):
            known = np.searchsorted(local, hashes)
            source, place = owners[known], places[known]
            where, there = B.find(far, hashes)
            if there.any():
                source, place = np.where(there, far_source[where], source), np.where(there, far_place[where], place)
            text = words.text_of()
            copied = source < ids[a:b][text[at]]
            at, source, place = at[copied], source[copied], place[copied]
            new = np.ones(len(at), bool)
            new[1:] = ((at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (place[1:] != place[:-1] + 1)
                       | (text[at[1:]] != text[at[:-1]]))
            start, stop = at[new], at[np.append(new[1:], True)[:len(at)]] + window
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, stop, -1)
            keep = np.cumsum(cover[:-1]) == 0
            counts = np.diff(words.offsets)
            removed = counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.offsets])
            owner = text[start]
            spans = pa.StructArray.from_arrays(
                [pa.array(start - words.offsets[owner]), pa.array(stop - start), pa.array(source[new].astype(np.int64)),
                 pa.array(place[new].astype(np.int64))], ["start", "length", "source", "source_start"])
            cuts = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
            out.append(pa.table({
                "doc_id": pa.array(ids[a:b], mask=ids[a:b] == _LAST), "n_words": counts, "n_removed": removed,
                "kept_text": pa.array(joined(words, keep), pa.binary()).cast(pa.string()),
                "factors": pa.ListArray.from_arrays(pa.array(cuts), spans)}))
        return pa.concat_tables(out)

    groups = dealt.groupBy("block")
    common = B.answer(groups.applyInArrow(anchors, B.ENTRIES), shared)
    sources = (groups.cogroup(common.groupBy("block")).applyInArrow(firsts, B.ENTRIES + _PLACES)
               .groupBy("range").applyInArrow(_earliest, B.ANSWERS + _PLACES))
    return groups.cogroup(sources.groupBy("block")).applyInArrow(factor, RESULT)
