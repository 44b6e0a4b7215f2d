"""Rolling hashes of words and word runs over whole Arrow batches, in numpy.

A word's hash is a polynomial of its bytes, a run's hash a polynomial of its
words' hashes, both modulo 2^64 (Rabin-Karp). Prefix sums give every run of a
fixed length in one pass. All hashes are equal in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _inverse(base: np.uint64) -> np.uint64:
    """Inverse of an odd number modulo 2^64."""
    return np.uint64(pow(int(base), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is uniform."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), at


class Words:
    """Hashes of the white-space separated words of every text in a column.

    Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``. ``hashes`` has
    the words of all texts one after another; those of text ``i`` are
    ``hashes[first[i]:first[i + 1]]``. ``fold`` lower-cases A to Z.
    """

    def __init__(self, column: pa.Array, fold: bool = False) -> None:
        data, offsets = text_buffers(column)
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        heads = np.unique(offsets[:-1])
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = self._stop(data, heads, at, end)
            cuts = heads[np.searchsorted(heads, at) : np.searchsorted(heads, stop)] - at
            s, h = _word_hashes(data[at:stop], cuts, fold)
            starts.append(s + at)
            hashes.append(h)
            at = stop
        self.hashes = np.concatenate(hashes)
        self.first = np.searchsorted(np.concatenate(starts), offsets)

    @staticmethod
    def _stop(data: np.ndarray, heads: np.ndarray, at: int, end: int) -> int:
        """End of a chunk of bytes that cuts no word."""
        stop = at + _CHUNK
        while stop < end:
            part = data[stop : stop + _CHUNK]
            gaps = np.flatnonzero(_blank(part))
            k = np.searchsorted(heads, stop)
            head = int(heads[k]) if k < len(heads) else end
            near = stop + int(gaps[0]) if len(gaps) else stop + len(part)
            if len(gaps) or head <= near:
                return min(near, head)
            stop = near
        return end

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words that start at each word; False where a text ends sooner."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(n, np.uint64), np.zeros(n, bool)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_STEP, n), out=sums[1:])
        out = np.zeros(n, np.uint64)
        out[: n - length + 1] = mix((sums[length:] - sums[: n - length + 1]) * _powers(_inverse(_STEP), n - length + 1))
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return out, np.arange(length, n + length) <= ends

    def shingle_sets(self, length: int):
        """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
        runs, whole = self.runs(length)
        for a, b in zip(self.first[:-1], self.first[1:]):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            elif b > a:
                powers = _powers(_STEP, b - a)
                yield mix(np.sum(self.hashes[a:b] * powers, dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _word_hashes(data: np.ndarray, cuts: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; ``cuts`` are positions where a new text begins."""
    word = ~_blank(data)
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~word[:-1]
    fresh[cuts] = True
    starts = np.flatnonzero(word & fresh[:-1])
    after = np.ones(len(data), bool)
    after[:-1] = ~word[1:] | fresh[1:-1]
    ends = np.flatnonzero(word & after) + 1
    letters = data.astype(np.uint64)
    if fold:
        letters += np.uint64(32) * ((data >= 65) & (data <= 90))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_inverse(_BASE), len(data))[starts]
    return starts, mix(hashes)
