"""Hashes of words and of runs of words for whole Arrow batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(2024).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.roll(_BYTE, -32), _BYTE)  # A-Z as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word between ASCII white space, and each text's first word in that array.

    The second array has one more entry than there are texts. Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or ends[0] == ends[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~_SPACES[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    first = np.flatnonzero(inside & (border[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (border[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes, table = np.empty(len(first), np.uint64), _FOLDED if fold_case else _BYTE
    up, down = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
    at = 0
    while at < len(first):  # as many words as fit a block; a longer word is a block of its own
        to = max(at + 1, int(np.searchsorted(last, first[at] + _BLOCK, "right")))
        start, size = first[at], int(last[to - 1] - first[at])
        if size > len(up):
            up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[start:start + size]] * up[:size], out=sums[1:])
        a, b = first[at:to] - start, last[at:to] - start
        hashes[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mixed(hashes), np.searchsorted(first, ends)


def run_hashes(words: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions are missing.

    Runs over the border of two texts are for the caller to leave out.
    """
    if len(words) < n:
        return words[:0]
    base = mixed(np.array([seed], np.uint64)) | np.uint64(1)
    done, size = None, 0  # runs of ``size`` words so far, built from runs of doubling length
    part, width, left = words, 1, n
    power = base
    while left:
        if left & 1:
            if done is None:
                done = part
            else:
                k = len(words) - size - width + 1
                done = done[:k] * power + part[size:size + k]
            size += width
        left >>= 1
        if left:
            part = part[:-width] * power + part[width:]
            power, width = power * power, width * 2
    return mixed(done[:len(words) - n + 1])


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each ``n`` neighbouring values."""
    width = 1
    while width * 2 <= n:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - (n - width)], values[n - width:])
