"""Sets of word shingles as 64-bit hashes, computed for a block of texts at once.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

from mise.llm.blocks import StringHashes, mix

SHINGLE_WORDS = 5

_BASE = np.uint64(0x5851F42D4C957F2D)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the index of each text's first word (with
    the number of words last)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = StringHashes(_LOWER[data]).of(starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on (across texts too; callers cut there)."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k:k + count]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles, sorted; a shorter text's words are one
    shingle, and a text without words has none."""
    _, _, hashes, first = words(data, offsets)
    grams = ngrams(hashes, n)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        sets.append(np.unique(grams[a:b - n + 1]) if b - a >= n else ngrams(hashes[a:b], b - a)
                    if b > a else np.empty(0, np.uint64))
    return sets
