"""Word-shingle sets of whole texts as sorted 64-bit hashes, and their
SetSketch registers.

A word is a run of anything but ASCII white space, compared with A-Z in lower
case. A text's set holds its distinct runs of ``width`` words; a shorter text
counts as one shingle, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SLICE_BYTES = 1 << 18
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)

SKETCH_BASE = 1.01
SKETCH_RATE = 20.0
SKETCH_TOP = 4000
SKETCH_BLOCK = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draws(n: int, seed: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * _BYTE_BASE + np.uint64(seed))


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    table = _draws(256, 11)
    if fold:
        table[65:91] = table[97:123]
    return table


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = int(_BYTE_BASE)
    inverse = pow(base, -1, 1 << 64)
    up = np.full(n, base, dtype=np.uint64)
    down = np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: bytes, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start byte and hash of each word of ``data``; ``fold`` reads A-Z as a-z."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = np.ones(len(raw) + 2, dtype=bool)
    space[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    size = max(2 * SLICE_BYTES, 1 << int(len(raw) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(fold)[raw] * up[:len(raw)], out=sums[1:])
    return start, _mix((sums[end] - sums[start]) * down[start])


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words."""
    factors = _draws(width, 23) | np.uint64(1)
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * factors[k]
    return _mix(total)


def word_runs(texts: Sequence[str | None], fold: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order. Short texts are hashed together
    to save calls; a long one is hashed alone."""
    pending: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        pending.append(data)
        held += len(data) + 1
        if held >= SLICE_BYTES:
            yield from _slice_words(pending, fold)
            pending, held = [], 0
    yield from _slice_words(pending, fold)


def _slice_words(parts: list[bytes], fold: bool) -> Iterator[np.ndarray]:
    if parts:
        start, words = _word_hashes(b" ".join(parts), fold)
        stops = np.searchsorted(start, np.cumsum([len(p) + 1 for p in parts]))
        yield from np.split(words, stops[:-1])


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for words in word_runs(texts):
        if len(words):
            words = np.sort(combine(words, min(width, len(words))))
            words = words[np.concatenate(([True], words[1:] != words[:-1]))]
        yield words


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Common members of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == 0:
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def registers(hashes: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers: per register the least of the set's exponential
    draws, kept as its truncated level on an exponential scale.

    The registers of a union are the element-wise maxima of the parts'.
    """
    words = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = (_draws(count, 37).astype(np.uint32) | np.uint32(1))[:, None]
    least = (factors * words[:SKETCH_BLOCK]).min(axis=1)
    for at in range(SKETCH_BLOCK, len(words), SKETCH_BLOCK):
        least = np.minimum(least, (factors * words[at:at + SKETCH_BLOCK]).min(axis=1))
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32) / SKETCH_RATE
    level = np.floor(1.0 - np.log(draw) / np.log(SKETCH_BASE))
    return np.clip(level, 0, SKETCH_TOP).astype(np.int16)
