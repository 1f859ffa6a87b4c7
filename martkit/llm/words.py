"""Words of whole texts as 64-bit codes, computed on Arrow buffers without a Python object per word.

A word's code is a polynomial hash of its bytes. One running sum over a text's bytes gives the
codes of all its words at once, so texts of any length are read in a few passes. Equal words have
equal codes in every process, and different words share one with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 17
_BLOCK = 1 << 20


def mixed(codes: np.ndarray) -> np.ndarray:
    """The same numbers with their bits spread evenly (a one-to-one mapping)."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words in reading order: the text they belong to, where they lie in the bytes, and their codes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the runs of ``n`` words that start at each word, and whether the text holds all ``n``.

        A run that the text's end cuts short has a code of its own, which no full run shares.
        """
        size = len(self.code)
        total = mixed(self.code)
        full = np.ones(size, bool)
        for k in range(1, n):
            nxt = np.zeros(size, np.uint64)
            same = np.zeros(size, bool)
            if k < size:
                same[:-k] = self.text[k:] == self.text[:-k]
                nxt[:-k] = np.where(same[:-k], self.code[k:], np.uint64(0))
            total = mixed(total * np.uint64(_BASE) + nxt)
            full = same
        return total, full


class Splitter:
    """Finds the words of texts: runs of bytes outside ``separators``.

    ``fold_case`` gives A-Z the codes of a-z. Only ASCII bytes can be separators, so a
    character of several bytes is never cut.
    """

    def __init__(self, separators: bytes, fold_case: bool = False) -> None:
        values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
        if fold_case:
            values[65:91] = values[97:123]
        inside = np.ones(256, bool)
        inside[np.frombuffer(separators, np.uint8)] = False
        values[~inside] = 0
        self.values, self.inside = values, inside
        self._grow(_SEGMENT)

    def _grow(self, n: int) -> None:
        self.power, self.inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
        inside = self.inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        edges = offsets[:-1][filled]
        first[edges] = inside[edges]
        edges = offsets[1:][filled] - 1
        last[edges] = inside[edges]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        code = np.empty(len(start), np.uint64)
        i = 0
        while i < len(start):
            j = max(i + 1, int(np.searchsorted(end, start[i] + _SEGMENT, "right")))
            low, high = start[i], end[j - 1]
            if high - low > len(self.power):
                self._grow(int(high - low))
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.values[data[low:high]] * self.power[: high - low], out=total[1:])
            code[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * self.inverse[start[i:j] - low]
            i = j
        return Words(np.searchsorted(offsets, start, "right") - 1, start, end, mixed(code))


#: ASCII characters that are neither letters nor digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
#: ASCII white space.
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def blocks(texts: pa.Array, limit: int = _BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of an Arrow column, about ``limit`` bytes at a time.

    Yields the first and last (exclusive) position, the bytes, and the offsets of the texts in
    them. A NULL text has no bytes. A longer text comes alone and whole.
    """
    if len(texts) == 0:
        return
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, held = texts.buffers()
    width = np.int64 if wide else np.int32
    offsets = np.frombuffer(places, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = min(len(texts), max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1))
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def counts_per(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number (or sum of ``weights``) of the entries of each of ``n`` texts, as 64-bit integers."""
    return np.bincount(text, weights, n).astype(np.int64)
