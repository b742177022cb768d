"""Lossless compression of token ids: a context-mixing model drives a range coder.

For the next id the model mixes three predictions: the id that last followed the two ids
before it, the id that last followed the one id before it, and how often each id has
occurred (order 2, 1 and 0).  The weights of the first two follow how often they were right
when they had been right as many times in a row.  The mixture is an interval of whole
numbers for each id, which a range coder narrows.

A block is cut into lanes that advance together as NumPy arrays and share one model, which
both sides update after each step in the same way.  Every block starts with a fresh model
and ends with a CRC-32 checksum, so blocks can be read on their own and damage is noticed.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

LANES, LEAST_STEPS = 2048, 256
TOTAL_BITS, LEAST_BITS, COUNT_BITS = 28, 22, 21
CONTEXT_BITS, STREAK = 18, 8
HEADER = struct.Struct("<4sIIII")
MAGIC = b"IDS1"

_U = np.uint64
_LOW = _U(0xFFFFFFFF)


class Predictor:
    """The id that last followed a context, and how many times in a row it was right."""

    def __init__(self):
        self.ids = np.zeros(1 << CONTEXT_BITS, np.int64)
        self.streaks = np.zeros(1 << CONTEXT_BITS, np.int64)
        self.hits, self.tries = np.ones(STREAK, np.int64), np.full(STREAK, 4, np.int64)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids, and the share (in 1024ths) of earlier predictions like each that
        were right."""
        self.contexts, self.guess, self.streak = contexts, self.ids[contexts], self.streaks[contexts]
        return self.guess, (1000 * self.hits // self.tries)[self.streak]

    def learn(self, ids: np.ndarray) -> None:
        right = self.guess == ids
        self.hits += np.bincount(self.streak[right], minlength=STREAK)
        self.tries += np.bincount(self.streak, minlength=STREAK)
        self.streaks[self.contexts] = np.where(right, np.minimum(self.streak + 1, STREAK - 1), 0)
        self.ids[self.contexts] = np.where(right | (self.streak < 2), ids, self.guess)


class Mixture:
    """Intervals of the next id of each lane, out of 2 ** TOTAL_BITS."""

    def __init__(self, alphabet: int, lanes: int):
        self.counts = np.ones(alphabet, np.int64)
        self.pending, self.seen = [], 0
        self.one, self.two = Predictor(), Predictor()
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        if self.pending:
            self.counts += np.bincount(np.concatenate(self.pending), minlength=len(self.counts))
        while self.counts.sum() >> COUNT_BITS and self.counts.max() > 1:
            self.counts = (self.counts + 1) >> 1
        self.ends = np.concatenate([[0], np.cumsum(self.counts)])
        self.pending, self.due = [], self.seen + max(self.seen >> 3, 1)

    def weigh(self) -> None:
        mask = (1 << CONTEXT_BITS) - 1
        self.guess2, share2 = self.two.predict((self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 7 & mask)
        self.guess1, share1 = self.one.predict(self.last * 0x9E3779B1 >> 5 & mask)
        room = (1 << TOTAL_BITS) - (1 << LEAST_BITS)
        self.weight2 = room * share2 >> 10
        self.weight1 = (room - self.weight2) * share1 >> 10
        self.rest = (1 << TOTAL_BITS) - self.weight2 - self.weight1

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the interval of each lane's id."""
        base, total = self.weight2 + self.weight1, self.ends[-1]
        start = base + self.rest * self.ends[ids] // total
        size = base + self.rest * self.ends[ids + 1] // total - start
        first = (ids == self.guess2) & (self.weight2 > 0)
        second = (ids == self.guess1) & (self.weight1 > 0)
        start = np.where(first, 0, np.where(second, self.weight2, start))
        return start, np.where(first, self.weight2, np.where(second, self.weight1, size))

    def identify(self, values: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's value."""
        base = self.weight2 + self.weight1
        counted = ((np.maximum(values - base, 0) + 1) * self.ends[-1] - 1) // self.rest
        ids = np.searchsorted(self.ends, counted, side="right") - 1
        return np.where(values < self.weight2, self.guess2, np.where(values < base, self.guess1, ids))

    def learn(self, ids: np.ndarray) -> None:
        self.one.learn(ids)
        self.two.learn(ids)
        self.before, self.last = self.last, ids
        self.pending.append(ids)
        self.seen += len(ids)
        if self.seen >= self.due:
            self._refresh()


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Narrow each lane's range in place; true where its upper 32 bits are settled."""
    unit = width >> _U(TOTAL_BITS)
    low += unit * start.astype(_U)
    np.multiply(unit, size.astype(_U), out=width)
    same = (low ^ (low + width - _U(1))) <= _LOW
    tight = ~same & (width <= _LOW)
    if tight.any():  # the range straddles a boundary: keep the part below it
        width[tight] = (~low[tight] & _LOW) + _U(1)
    return same | tight


def compress(ids: np.ndarray) -> bytes:
    """One block of ids (whole numbers from 0)."""
    n = len(ids)
    lanes = min(LANES, n // LEAST_STEPS + 1)
    steps = -(-n // lanes)
    alphabet = int(ids.max(initial=0)) + 1
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    words, sizes, lane = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64), np.arange(lanes)
    model = Mixture(alphabet, lanes)
    for now in table:
        model.weigh()
        out = _narrow(low, width, *model.interval(now))
        words[lane[out], sizes[out]] = low[out] >> _U(32)
        sizes += out
        low[out] <<= _U(32)
        width[out] <<= _U(32)
        model.learn(now)
    words[lane, sizes], words[lane, sizes + 1] = low >> _U(32), low & _LOW
    sizes += 2
    body = (HEADER.pack(MAGIC, n, lanes, steps, alphabet) + sizes.astype("<u4").tobytes()
            + words[np.arange(steps + 2) < sizes[:, None]].astype("<u4").tobytes())
    return body + struct.pack("<I", crc32(body))


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError when the block is damaged."""
    if len(block) < HEADER.size + 4 or crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged block of token ids")
    _, n, lanes, steps, alphabet = HEADER.unpack_from(block)
    numbers = np.frombuffer(block[HEADER.size:-4], "<u4").astype(_U)
    sizes, words = numbers[:lanes].astype(np.int64), np.append(numbers[lanes:], _U(0))
    at = np.cumsum(sizes) - sizes
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    code = words[at] << _U(32) | words[at + 1]
    at += 2
    table = np.zeros((steps, lanes), np.int64)
    model = Mixture(alphabet, lanes)
    for now in table:
        model.weigh()
        now[:] = model.identify(((code - low) // (width >> _U(TOTAL_BITS))).astype(np.int64))
        out = _narrow(low, width, *model.interval(now))
        low[out] <<= _U(32)
        width[out] <<= _U(32)
        code[out] = code[out] << _U(32) | words[at[out]]
        at += out
        model.learn(now.copy())
    return table.T.reshape(-1)[:n]
