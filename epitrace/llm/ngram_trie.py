"""One level of an n-gram trie in compact, memory-mapped arrays.

A level lists the contexts, for each the words that follow it, and for each of these a
quantised probability. Contexts and the pointers to their words are monotone sequences in
Elias-Fano code; words are searched only among the successors of their context.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Probabilities are kept as steps of the negative common logarithm.
STEPS = 2000
MISSING = np.uint16(65535)


def to_code(log10_probability: np.ndarray) -> np.ndarray:
    """Quantise logarithms to two bytes; under 1e-32 all are alike."""
    return np.minimum(np.rint(-STEPS * log10_probability), MISSING - 1).astype(np.uint16)


def from_code(code: np.ndarray) -> np.ndarray:
    return code / -float(STEPS)


def first_at_least(values: np.ndarray, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each i, the first place in values[start[i]:end[i]], which is sorted, with at least wanted[i]; or end[i]."""
    out, open_ = start.copy(), np.flatnonzero(start < end)
    low, high, wanted = start[open_], end[open_], wanted[open_]
    while len(open_):
        middle = (low + high) >> 1
        less = values[middle] < wanted
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        out[open_] = low
        more = np.flatnonzero(low < high)
        open_, low, high, wanted = open_[more], low[more], high[more], wanted[more]
    return out


class EliasFano:
    """A sorted sequence of whole numbers: low bits as they are, high bits in unary.

    High parts are told apart by zeros in a bit string that has a one for each number.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        largest = int(values[-1]) if self.size else 0
        self.bits = min((0, 8, 16, 32), key=lambda bits: bits * self.size + (largest >> bits))
        self.low = values.astype({0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}[self.bits]) if self.bits else np.zeros(0, np.uint8)
        ones = np.zeros(-(-(self.size + (largest >> self.bits) + 2) // 64) * 64, np.uint8)
        ones[(values >> np.uint64(self.bits)).astype(np.int64) + np.arange(self.size)] = 1
        self.high = np.packbits(ones, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def arrays(self) -> list[str]:
        return ["low", "high", "ones"]

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Where the bit string has its one (or zero) number `rank`, counted from 0."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        at = np.searchsorted(before, rank, side="right") - 1
        word = self.high[at] if bit else ~self.high[at]
        rank, place = rank - before[at], at * 64
        for width in (32, 16, 8, 4, 2, 1):
            found = np.bitwise_count(word & np.uint64((1 << width) - 1))
            on = rank >= found
            rank = rank - found * on
            word = word >> (np.uint64(width) * on.astype(np.uint64))
            place = place + width * on
        return place

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = self._select(at, 1) - at
        return (high << self.bits) | self.low[at].astype(np.int64) if self.bits else high

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number in the sequence, or -1."""
        wanted = wanted.astype(np.uint64)
        high = (wanted >> np.uint64(self.bits)).astype(np.int64)
        zeros = len(self.high) * 64 - self.size
        known = high < zeros - 1
        high = np.where(known, high, 0)
        end = self._select(high, 0) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        if self.bits:
            low = (wanted & np.uint64((1 << self.bits) - 1)).astype(self.low.dtype)
            at = first_at_least(self.low, low, start, end)
            known &= (at < end) & (self.low[np.minimum(at, self.size - 1)] == low) if self.size else False
        else:
            at = start
            known &= start < end
        return np.where(known, at, -1)


class TrieLevel:
    """Contexts, their successors and a code for each pair, memory-mapped from a file without a name."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, codes: np.ndarray):
        """Takes one entry for each pair, sorted by context, then word."""
        first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(contexts) else np.zeros(0, np.int64)
        self.contexts = EliasFano(contexts[first])
        self.pointers = EliasFano(np.append(first, len(contexts)))
        self.words, self.codes = words, codes
        with tempfile.TemporaryFile() as file:
            for part, names in ((self.contexts, self.contexts.arrays()), (self.pointers, self.pointers.arrays()), (self, ["words", "codes"])):
                for name in names:
                    setattr(part, name, _mapped(file, getattr(part, name)))

    def codes_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each pair, or MISSING. A context is looked up once for all pairs in a row that have it."""
        out = np.full(len(words), MISSING, np.uint16)
        first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(contexts) else np.zeros(0, np.int64)
        place, sizes = self.contexts.find(contexts[first]), np.diff(np.append(first, len(contexts)))
        known, sizes, place = np.flatnonzero(np.repeat(place >= 0, sizes)), sizes[place >= 0], place[place >= 0]
        start, end = np.repeat(self.pointers[place], sizes), np.repeat(self.pointers[place + 1], sizes)
        at = first_at_least(self.words, words[known], start, end)
        hit = at < end
        hit[hit] = self.words[at[hit]] == words[known][hit]
        out[known[hit]] = self.codes[at[hit]]
        return out


def _mapped(file, values: np.ndarray) -> np.ndarray:
    """Append an array to the file and return it mapped from there."""
    if not len(values):
        return values
    start = file.seek(0, 2)
    file.write(bytes(-start % 8) + values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", start + -start % 8, values.shape)
