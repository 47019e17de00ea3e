"""Find personal data, and the words that give it away, by their co-occurrence in the corpus.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  These are the protected
entities.  A word in the same document gives an entity away to the degree that it narrows down which entity
stands there: with D documents, a word t and an entity e together in n of them,

    disclosed(t, e) = log(n * D / (docs(t) * docs(e))) / log(D / docs(e)),

1 if the word stands only with that entity and 0 if it stands with it no more often than by chance.  Words
that disclose ``threshold`` or more are marked wherever they stand in a document that holds the entity, and
replaced in the sanitised text.  All counts cover all documents.

Most entities stand in one document, where each rare word would seem to tell them.  So a word needs further
evidence: it stands among the ``NEAR`` words on either side of an entity, like a name before its address, or in
the entity's own text, like the name in an e-mail address, or it meets the entity in ``SUPPORT`` documents or more.

Cases: null and empty texts hold nothing; spans count code points, their end is exclusive; rows that share
a doc_id are told apart by their text; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators.keys import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_SPAN = "struct<kind:string,start:long,end:long>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
NEAR, SUPPORT = 2, 3
#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 500_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", domain.end() if domain else at + 1)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data in a text, by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


def _tuples(spans: list[dict]) -> list[tuple[str, int, int]]:
    return [(s["kind"], s["start"], s["end"]) for s in spans]


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with zeros in place of its entities, so that only words outside them are found."""
    out, done = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        if end > done:
            start = max(start, done)
            out += [text[done:start], "0" * (end - start)]
            done = end
    return "".join(out) + text[done:]


def _terms(text: str, spans: list[tuple[str, int, int]]) -> set[str]:
    """The distinct words outside entities, in lower case."""
    return {w.lower() for w in set(_TERM.findall(_without(text, spans)))}


def _close(text: str, spans: list[tuple[str, int, int]]) -> set[str]:
    """The words, in lower case, that stand next to an entity or in its own text."""
    words = [(w.start(), w[0].lower()) for w in _TERM.finditer(_without(text, spans))]
    found = set()
    for _, start, end in spans:
        before, after = bisect_left(words, (start,)), bisect_left(words, (end,))
        found.update(w for _, w in words[max(0, before - NEAR):before] + words[after:after + NEAR])
        found.update(w.lower() for w in _TERM.findall(text[start:end]))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """Entities of every document, and the text of those that have any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [entities(t or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], batch["row"], pa.array(spans, _SPANS),
                 pa.array([t if s else None for t, s in zip(texts, spans)], pa.string())], ["doc_id", "text_key", "row", "spans", "text"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        run, f"doc_id long, text_key long, row long, spans array<{_SPAN}>, text string")


def _document_counts(docs: DataFrame) -> DataFrame:
    """How many documents hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        passed = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])
        for batch in batches:
            for text in batch["text"].to_pylist():
                if text:
                    counts.update(_terms(text, entities(text)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield passed()
                    counts.clear()
        yield passed()

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def _held(found: DataFrame) -> DataFrame:
    """The distinct entities and words of each document that holds entities; ``close`` words stand by themselves too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(t, _tuples(s)) for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            names = [list({f"{k}:{t[a:b].lower()}" for k, a, b in s}) for t, s in both]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(names, pa.list_(pa.string())),
                                              pa.array([list(_terms(t, s)) for t, s in both], pa.list_(pa.string())),
                                              pa.array([list(_close(t, s)) for t, s in both], pa.list_(pa.string()))],
                                             ["row", "entities", "terms", "close"])

    return found.where("text is not null").select("row", "text", "spans").mapInArrow(
        run, "row long, entities array<string>, terms array<string>, close array<string>")


def _telling(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``row`` and the words that give one of its entities away.

    Entities that stand in the same documents are given away by the same words, so they count as one: a
    document with thousands of addresses of its own doesn't pair each of them with each word.
    """
    total, held = float(found.count()), _held(found)
    named = held.select("row", F.explode(F.transform("entities", lambda e: F.xxhash64(e))).alias("entity"))
    places = named.groupBy("entity").agg(F.count("*").alias("with_entity"), F.sum(F.col("row").cast("decimal(20,0)")).alias("rows"))
    alike = named.join(places, "entity").select("row", "with_entity", F.xxhash64("with_entity", "rows").alias("alike")).distinct()
    close = held.select("row", F.explode("close").alias("term"), F.lit(True).alias("close"))
    terms = held.select("row", F.explode("terms").alias("term")).join(close, ["row", "term"], "left")
    beside = terms.join(alike, "row")
    pairs = beside.groupBy("alike", "with_entity", "term").agg(F.count("*").alias("both"), F.max("close").alias("close"))
    pairs = pairs.where(F.col("close") | (F.col("both") >= SUPPORT))
    bits = F.log(F.lit(total) / F.col("with_entity"))
    gained = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    telling = pairs.join(_document_counts(docs), "term").where((bits > 0) & (gained >= threshold * bits)).select("alike", "term")
    return beside.join(telling, ["alike", "term"]).groupBy("row").agg(F.collect_set("term").alias("terms"))


def find_private_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``spans`` of every document.

    A span has a kind (one of ``KINDS``, or ``term`` for a word that gives an entity away), start and end.
    """
    found = materialize(_scan(docs))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans, terms in zip(*(batch[c].to_pylist() for c in ("text", "spans", "terms"))):
                spans, terms = _tuples(spans), set(terms or ())
                words = _TERM.finditer(_without(text, spans)) if terms else ()
                out.append(spans + [("term", *w.span()) for w in words if w[0].lower() in terms])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(out, _SPANS)], ["doc_id", "text_key", "spans"])

    return found.join(_telling(docs, found, threshold), "row", "left").select("doc_id", "text_key", "text", "spans", "terms").mapInArrow(
        mark, f"doc_id long, text_key long, spans array<{_SPAN}>")


def sanitised(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans):
        if -end > done:
            out += [text[done:start], f"[{kind.upper()}]"] if start >= done else []
            done = -end
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with personal data and telling words replaced in ``text``; other columns stay.

    ``settings`` go to ``find_private_data``.
    """
    spans = find_private_data(docs, **settings).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_key"])
    columns = docs.columns
    both = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sanitised(t, [(s["kind"], s["start"], s["end"]) for s in spans]) if spans else t
                     for t, spans in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], columns)

    return both.drop("_id", "_key").mapInArrow(run, docs.schema)
