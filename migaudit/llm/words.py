"""Splitting texts into words and hashing words and word sequences, vectorised with numpy.

Texts are handled as UTF-8 bytes.  A word's 64-bit hash depends on its bytes only, so hashes made by different
tasks, jobs and machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
# Texts are hashed in pieces of about this many bytes, so that a very long text needs little more memory than itself.
PIECE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20_240_501))
_BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C13 | 3
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_SEQUENCE_FACTORS = _random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Turns a text into one hash per word.

    ``separators`` are the single bytes that end a word (ASCII white space by default); ``fold_case`` gives the
    ASCII letters A-Z the hashes of a-z.
    """

    def __init__(self, separators: bytes = WHITESPACE, fold_case: bool = False):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self.values = _BYTE_VALUES.copy()
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.up = _powers(_BASE, 1024)
        self.down = _powers(_INVERSE_BASE, 1024)

    def __call__(self, text: bytes | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint64)
        return np.concatenate([self._hash(piece) for piece in pieces(text)])

    def _hash(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = (_powers(b, 2 * len(data)) for b in (_BASE, _INVERSE_BASE))
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.in_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a text after white space into pieces of about ``PIECE_BYTES``; a longer word stays in one piece."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = max(text.rfind(bytes([c]), at, at + PIECE_BYTES) for c in WHITESPACE)
        if cut < 0:
            cut = min((f for c in WHITESPACE if (f := text.find(bytes([c]), at + PIECE_BYTES)) >= 0), default=len(text))
        yield text[at:cut + 1]
        at = cut + 1
    yield text[at:]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words; none if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += words[i:i + count] * _SEQUENCE_FACTORS[i]
    return mix64(total)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash of each of the spans of words, whatever their lengths."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words))))
    return mix64((sums[ends] - sums[starts]) * _powers(_INVERSE_BASE, len(words))[starts] + (ends - starts).astype(np.uint64))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one run; no words, no runs."""
    if 0 < len(words) < length:
        return sequence_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(sequence_hashes(words, length))


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return values.view(np.int64)
