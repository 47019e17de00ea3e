"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
position of a word; dynamic programming carries the best score and the number of
pieces of the best split.  Ties fall as in the tokenizers library's Unigram model:
of equal scores the longest last piece stays.  A character that no one-character
piece covers may count as unknown, at the lowest score less 10, and is then
spelled out in bytes if the vocabulary has byte pieces, else neighbouring
unknown characters make one token.

Words start at each blank, which the vocabulary writes as U+2581, and a text
starts with one.  Every task keeps the counts of up to ``REMEMBERED`` words.
Cases: null and empty texts have 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

REMEMBERED = 500_000
BLANK = "▁"


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts tokens of texts under scored ``pieces``."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10.0
        self.in_bytes = {f"<0x{b:02X}>" for b in range(256)} <= {p for p, _ in pieces}
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of pieces in the best split of one word."""
        n = len(word)
        found: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, match in self.automaton.iter(word):
            found[end + 1].append(match)
        best, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            top, last = None, 0
            for size, score in found[end]:
                total = best[end - size] + score
                if top is None or total > top:
                    top, last = total, size
            if last != 1 and not any(size == 1 for size, _ in found[end]):
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, last = total, 0
            best[end] = top
            if last:
                count[end] = count[end - last] + 1
            else:
                unknown[end] = True
                more = len(word[end - 1].encode("utf-8", "surrogatepass")) if self.in_bytes else not unknown[end - 1]
                count[end] = count[end - 1] + more
        return count[n]

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        if not text:
            return 0
        words = text.replace(" ", BLANK).removeprefix(BLANK).split(BLANK)
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.count_word(BLANK + word)
        total = sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            known.clear()
        return total


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of every text under the model's scored pieces."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(pieces.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(map(counter.count, texts), pa.int64())],
                ["doc_id", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, n_tokens long")
