"""Words of texts as numpy arrays: ASCII-blank separated words, their hashes and windows.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return, unchanged or with A-Z lower-cased.  Hashing works
on whole byte buffers, so a text costs a few array operations and no Python
object per word.  A word's hash is a polynomial over random 64-bit codes of its
bytes, mixed; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[list(b" \t\n\r\x0b\x0c")] = True
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _codes(fold) for fold in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = (_powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE))


@dataclass
class Words:
    """Words of several texts: ``hashes``, byte ``starts`` and ``ends`` in ``data``.

    Words ``offsets[i]:offsets[i + 1]`` belong to text ``i``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def last(self) -> np.ndarray:
        """For each word the index after the last word of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets))

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, and the index of each one's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = self.hashes[:n].copy()
        for j in range(1, size):
            total *= _STEP
            total += self.hashes[j:n + j]
        at = np.flatnonzero(np.arange(n) + size <= self.last()[:n])
        return mix(total[at]), at


def _hash_piece(data: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blank = _SEPARATOR[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _TABLES
    if len(data) > _PIECE:
        powers, inverses = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[fold][data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def hash_words(texts: Sequence[bytes | None], fold: bool = False) -> Words:
    """Hash the words of ``texts`` (None counts as empty); ``fold`` lower-cases A-Z.

    Buffers are hashed in pieces that end at a blank, so memory stays a small
    multiple of the texts' size.
    """
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        blanks = np.flatnonzero(_SEPARATOR[data[start:end]])
        while not len(blanks):
            start_of_search, end = end, min(end + _PIECE, len(data))
            blanks = np.flatnonzero(_SEPARATOR[data[start_of_search:end]]) + (start_of_search - start)
        end = start + int(blanks[-1]) + 1
        hashes, starts, ends = _hash_piece(data[start:end], fold)
        found.append((hashes, starts + start, ends + start))
        start = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, firsts))


def chunks(texts: Sequence[bytes | None], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes, at least one text each."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or b"")
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    lengths = (words.ends - words.starts)[keep] + 1
    stops = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(stops[-1]) - np.repeat(stops[:-1], lengths)
    out = words.data[np.repeat(words.starts[keep], lengths) + within]
    out[stops[1:] - 1] = 32
    counts = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    bounds, whole = stops[counts].tolist(), out.tobytes()
    return [whole[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]
