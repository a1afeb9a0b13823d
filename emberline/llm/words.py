"""Words, word hashes and n-gram hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the space and the control characters
tab to carriage return.  Hashes are 64 bits wide, depend on the bytes alone
(so they agree between tasks and runs) and come from running sums, without a
Python step for each word.  Texts are taken in slices of bounded size, so the
memory needed does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BLOCK = 1 << 16
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@lru_cache(maxsize=8)
def _powers(base: int) -> np.ndarray:
    """base**i modulo 2**64 for i < BLOCK."""
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span, from one running sum.

    A power of the base is the product of a block's power and one within the
    block, so the tables have one size for texts of any length.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    power, block = _powers(base), _powers(pow(base, BLOCK, 1 << 64))
    for i, at in enumerate(range(0, len(values), BLOCK)):
        part = values[at: at + BLOCK]
        np.multiply(part, power[: len(part)] * block[i], out=total[at + 1: at + 1 + len(part)])
    np.cumsum(total, out=total)
    inverse = pow(base, -1, 1 << 64)  # an odd base has an inverse
    low, high = _powers(inverse), _powers(pow(inverse, BLOCK, 1 << 64))
    return mix((total[ends] - total[starts]) * low[starts % BLOCK] * high[starts // BLOCK])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes data[start:end] for each span."""
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    return _spans(data.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)


class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes, ``text_at[i]:text_at[i + 1]`` those of
    text i; ``start`` and ``end`` are each word's place in ``data`` and
    ``first[i]:first[i + 1]`` the words of text i.
    """

    def __init__(self, data: np.ndarray, text_at: np.ndarray):
        self.data, self.text_at = data, text_at
        inside = (data != 32) & ((data < 9) | (data > 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[text_at] = True
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, text_at)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word's bytes; ``fold_case`` ignores the case of A to Z."""
        return span_hashes(self.data, self.start, self.end, fold_case)

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that lie in one text, and the index of each run's first word."""
        at = np.arange(max(0, len(hashes) - n + 1))
        last = np.repeat(self.first[1:], np.diff(self.first))[: len(at)]
        at = at[at + n <= last]
        return _spans(hashes, at, at + n, _WORD_BASE), at


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, their words), for rows of about ``size`` bytes together; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, stop, Words(data[at[row]: at[stop]], at[row: stop + 1] - at[row])
        row = stop
