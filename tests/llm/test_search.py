"""Private data, benchmark leaks and fingerprints."""

import math
import random
import re

import numpy as np

from cinestar.llm.decontaminate import MASKS, SPAN, Benchmark, find_leaks
from cinestar.llm.order_minhash import fingerprint_with_edits, likeness, sketch
from cinestar.llm.private_data import entities, find_private_data, sanitise
from cinestar.llm.words import hash_words

#: Addresses and numbers made up for the test.
MADE_UP = ("x a.b+c@mail.example.com, @no.de a@b c@d.e@f.g 1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 or 4111 1111 1111 1111 or "
           "4111-1111-1111-1112 or +1 (555) 010-9999 +12 0001.02.3.4 " + "7" * 5000)


def test_entities_match_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    found = entities(MADE_UP)
    assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in re.finditer(plain["email"], MADE_UP)]
    assert [s[1:] for s in found if s[0] == "ip"] == [
        m.span() for m in re.finditer(plain["ip"], MADE_UP) if all(int(p) < 256 for p in m[0].split("."))]
    assert [MADE_UP[a:b] for k, a, b in found if k in ("card", "phone")] == ["4111 1111 1111 1111", "+1 (555) 010-9999"]


def test_words_that_give_an_entity_away(spark, no_docs):
    mail = "write to {} {} about it"
    texts = [mail.format(w, a) for w, a in [("zorro", "z@example.com")] * 3 + [(f"name{i}x", f"u{i}@example.com") for i in range(9)]]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, terms string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in find_private_data(docs).collect()}
    assert spans[0] == ["email", "term"] and spans[5] == ["email"] and spans[12] == spans[13] == []
    clean = {r.doc_id: r for r in sanitise(docs).collect()}
    assert clean[0].text == "write to [TERM] [EMAIL] about it" and clean[12].text is None and clean[0].terms == "keep"
    assert find_private_data(no_docs).collect() == [] and sanitise(no_docs).collect() == []


def test_words_are_judged_by_all_documents(spark):
    """Invented texts: a name far from an address that stands once, and a word that is common away from addresses."""
    far = "so it goes on " * 20
    texts = [f"Quentin {far} write to q@example.com today, Quentin", *["so it goes on today"] * 30, "write it on"]
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = [r.text for r in sanitise(docs).collect() if "EMAIL" in r.text]
    assert clean == [f"[TERM] {far} [TERM] to [EMAIL] today, [TERM]"]


def telling_words(texts, threshold=0.5):
    """Words that give an entity away, per text, one word and entity at a time; for texts of letters and e-mail addresses."""
    split = [re.findall(r"\S+", t) for t in texts]
    words_of = [{w.lower() for w in ws if "@" not in w and len(w) > 2} for ws in split]
    mails_of = [{w.lower() for w in ws if "@" in w} for ws in split]
    found = [set() for _ in texts]
    for mail in set().union(*mails_of):
        holders = [i for i, m in enumerate(mails_of) if mail in m]
        for word in set().union(*(words_of[i] for i in holders)):
            both = [i for i in holders if word in words_of[i]]
            close = False
            for i in both:
                plain = [w.lower() for w in split[i] if "@" in w or len(w) > 2]
                for at in (k for k, w in enumerate(plain) if "@" in w):
                    sides = [w for w in plain[:at] if "@" not in w][-2:] + [w for w in plain[at:] if "@" not in w][:2]
                    close |= word in sides or word in re.split(r"[@.]", plain[at])
            with_word = sum(word in w for w in words_of)
            bits = math.log(len(texts) / len(holders))
            told = math.log(len(both) * len(texts) / (with_word * len(holders)))
            if bits > 0 and told >= threshold * bits and (close or len(both) >= 3):
                for i in both:
                    found[i].add(word)
    return found


def test_telling_words_match_the_definition(spark):
    """Random texts over few words, made up for the test, where each holds at most one address."""
    rng = random.Random(8)
    names = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7))) for _ in range(60)]
    texts = []
    for _ in range(80):
        words = [names[min(int(rng.expovariate(0.08)), 59)] for _ in range(rng.randrange(3, 25))]
        if rng.random() < 0.6:
            words.insert(rng.randrange(len(words)), f"{rng.choice(names[-25:])}@{rng.choice(['mail', 'post'])}.org")
        texts.append(" ".join(words))
    got = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marked = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"} for r in got}
    expected = telling_words(texts)
    assert marked == dict(enumerate(expected)) and sum(map(bool, expected)) > 10


def test_leaks_survive_replaced_words(spark, no_docs):
    item = [f"w{i}" for i in range(20)]
    changed = item[:6] + ["other"] + item[7:14] + ["new"] + item[15:]
    texts = ["so " + " ".join(item).upper() + " end", " ".join(["x"] * 30 + changed), " ".join(item[:8]), None, "", "x " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(4, " ".join(item)), (5, "too short"), (6, None)], "item_id long, text string")
    for settings in ({}, {"slice_bytes": 60}):
        got = {r.doc_id: [tuple(x) for x in r.leaks] for r in find_leaks(docs, benchmark, **settings).collect()}
        assert got == {0: [(4, 1, 20, 20)], 1: [(4, 30, 20, 18)], 2: [], 3: [], 4: [], 5: []}
    assert find_leaks(no_docs, benchmark).collect() == []
    assert all(not r.leaks for r in find_leaks(docs, benchmark.where("item_id < 0")).collect())


def test_alignments_match_brute_force():
    """Random texts of very few words, and words repeated over and over, all made up for the test."""
    rng = random.Random(6)
    few = lambda n, kinds: [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
    items = [few(40, 2), ["x"] * 30, ["x", "y"] * 12, few(30, 8), ["short"], few(12, 3)]
    text = few(60, 2) + ["x"] * 50 + ["x", "y"] * 20 + items[3][5:25] + items[5]
    expected = {(i, at - place) for i, item in enumerate(items) for place in range(len(item) - SPAN + 1)
                for at in range(len(text) - SPAN + 1) for mask in MASKS if all(text[at + j] == item[place + j] for j in mask)}
    index = Benchmark(np.arange(len(items)), [" ".join(item).encode() for item in items])
    got = index.alignments(hash_words([" ".join(text).encode()]).hashes)
    assert sorted(map(tuple, got.tolist())) == sorted(expected) and {i for i, _ in expected} == {0, 1, 2, 3, 5}


def test_repeated_documents_leak_alike(spark):
    """An invented passage in repeated rows, against one slice and several."""
    passage = " ".join(f"p{i}" for i in range(15))
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "other"), (None, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, passage) for i in range(3)] + [(9, "q " * 15)], "item_id long, text string")
    found = [sorted((str(r) for r in find_leaks(docs, benchmark, slice_bytes=size).collect())) for size in (1 << 20, 50)]
    assert found[0] == found[1] and len(found[0]) == 4


def test_fingerprints_follow_the_next_document(docs, rows, no_docs):
    got = {r.doc_id: r for r in fingerprint_with_edits(docs).collect()}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        text, after = text or "", after or ""
        half = len(text) // 2
        assert got[i].edited_text == text[:len(text) - half] + after[:half]
        assert got[i].near_next == likeness(sketch(text), sketch(after))
    assert got[65].fingerprint == got[3].fingerprint and fingerprint_with_edits(no_docs).collect() == []
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 3
    assert likeness(sketch(base), sketch(base.replace("lazy", "tired", 1))) > likeness(sketch(base), sketch(base[::-1]))


def test_fingerprints_do_not_depend_on_the_length():
    text = "".join(random.Random(4).choices("abcdefgh ", k=1030))
    assert likeness(sketch(text), sketch(text + "x")) > 0.9
