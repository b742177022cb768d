"""Arrow helpers shared by the text operators that run NumPy inside Spark tasks.

Spark hands a task Arrow batches of up to ten thousand rows.  ``text_blocks`` cuts
them into slices of a few megabytes of text, so a task's working memory follows the
slice size (or one single text, when it is longer) and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_812_433_253)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with their text column, nulls read as empty texts."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset at which each one starts
    (with the total length last)."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


class StringHashes:
    """64-bit hashes of any strings of a block of bytes, from running sums over the block.

    Each joins two polynomials in the bytes modulo a prime.  (Modulo a power of two, some long
    strings that differ in half of their bytes would share a hash, whatever the base.)
    """

    _powers: dict[int, np.ndarray] = {}

    def __init__(self, data: np.ndarray):
        self._sums = []
        for letters, base in zip(_LETTERS, BASES, strict=True):
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(letters[data] * self._power(base, len(data)) % PRIME, out=total[1:])
            self._sums.append((total, self._power(pow(base, -1, PRIME), len(data) + 1)))

    @classmethod
    def _power(cls, base: int, n: int) -> np.ndarray:
        """The first ``n`` powers of ``base``, kept for the next block."""
        known = cls._powers.get(base, np.ones(1, np.uint64))
        while len(known) < n:
            known = np.concatenate([known, known * np.uint64(pow(base, len(known), PRIME)) % PRIME])
        cls._powers[base] = known
        return known[:n]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = ((total[ends] - total[starts]) % PRIME * inverse[starts] % PRIME for total, inverse in self._sums)
        return mix(high << np.uint64(32) | low)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (multiply and xor-shift), element by element."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = mix(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256) % PRIME
