"""BPE and unigram counts against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from cinestar.llm.bpe import ByteBpe, encode_and_decode
from cinestar.llm.token_counts import BLANK, UnigramCounter, count_tokens, read_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(FOLDER, "byte_bpe_50k.json")


def odd_texts():
    """Random strings of awkward characters, made up for the test."""
    rng = random.Random(3)
    letters = "ab  \n\t'sltredé中\x1c\x85  ,.!1٣Ⅷ\U0001f600▁Z"
    return ["<|endoftext|>", "a<|endoftext|> b", "x" * 1000, "ab" * 700 + "é", "we'll'LL"] + [
        "".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(500)]


def test_bpe_matches_the_library():
    library, own = Tokenizer.from_file(BPE), ByteBpe(open(BPE, encoding="utf-8").read())
    for text, ids in zip(odd_texts(), own.encode(odd_texts())):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_bpe_round_trip(docs, rows, no_docs):
    got = {r.doc_id: r for r in encode_and_decode(docs, BPE).collect()}
    assert {i: r.decoded_text for i, r in got.items()} == {i: t or "" for i, t in rows}
    assert encode_and_decode(no_docs, BPE).collect() == []


def test_unigram_counts_match_the_library(docs, rows, no_docs):
    pieces = read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    tied = [("<unk>", 0.0)] + [(p, -float(len(p) % 3)) for p in ("a", "b", "ab", "ba", "aba", BLANK, BLANK + "a")]
    for vocabulary, in_bytes in ((pieces, True), (tied, False)):
        library, own = Tokenizer(models.Unigram(vocabulary, 0, in_bytes)), UnigramCounter(vocabulary)
        library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=BLANK, prepend_scheme="always", split=True)
        for text in odd_texts():
            assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, os.path.join(FOLDER, "piece_bpe_32k.model")).collect()}
    assert len(got) == len(rows) and got[60] == got[61] == 0
    assert count_tokens(no_docs, os.path.join(FOLDER, "piece_bpe_32k.model")).collect() == []
