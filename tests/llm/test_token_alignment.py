"""Token alignment against a direct count over whole texts."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cinestar.llm.token_alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
ODD = ["<|endoftext|> x", "a  b ", " a\n  b\t c", "x▁y", "中文 ﬁ é", "\r\n x", "don't  'll", "z" * 3000, "<0x41> </s>", "\x00", "a\xa0 b", "\x1c a"]


def by_definition(rows):
    """Groups and links from the tokens of each whole text, one offset at a time."""
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    bytes_of = {chr(c): b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*range(33, 127), *range(161, 173), *range(174, 256)])}
    bytes_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in bytes_of.values())}
    links, result = {}, {}
    for i, text in rows:
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(t, bytes(bytes_of[c] for c in p)) for t, p in zip(encoded.ids, encoded.tokens)]
        b = [(t, bytes([int(p[1:-1], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode())
             for t in second.encode(text or "") for p in [second.id_to_piece(t)]]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(p for _, p in side) != whole for side in (a, b)):
            links[i], result[i] = [], (0, 0, 0, "")
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for t, p in side:
                at += len(p)
                found[at] = t
            ends.append(found)
        common, start, groups = sorted(ends[0].keys() & ends[1].keys()), 0, []
        for end in common:
            groups.append("|".join(",".join(str(side[e]) for e in sorted(side) if start < e <= end) for side in ends))
            start = end
        links[i] = [(ends[0][e], ends[1][e]) for e in common]
        result[i] = (len(a), len(b), len(common), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(x for found in links.values() for x in found)
    top = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return {i: (*result[i][:3], len(f), sum(count[x] == top[x[1]] for x in f), sum(count[x] for x in f), result[i][3]) for i, f in links.items()}


def test_alignment_matches_the_definition(spark, docs, rows, no_docs):
    rng = random.Random(4)
    odd = ODD + ["".join(rng.choice("ab  \n\t'sé中.1▁") for _ in range(rng.randrange(20))) for _ in range(150)]
    extra = [(1000 + i, t) for i, t in enumerate(odd)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    short = [r for r in rows if len(r[1] or "") < 10_000] + extra
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(both.where("length(text) < 10000 or text is null"), RANKS, PIECES).collect()}
    assert got == by_definition(short)
    assert align_tokenizers(no_docs, RANKS, PIECES).collect() == []


def test_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    got = sorted((tuple(r)[:7] for r in align_tokenizers(docs, RANKS, PIECES).collect()), key=str)
    assert got == [(1, 2, 2, 2, 2, 2, 5), (1, 2, 2, 2, 2, 2, 5), (None, 1, 1, 1, 1, 1, 3)]
