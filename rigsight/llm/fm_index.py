"""A compressed index that counts how often stretches of a sequence occur in it.

The sequence is kept as its Burrows-Wheeler transform in a wavelet tree of packed
bits.  Backward search narrows a stretch down from its last symbol to its first;
here many stretches are searched at once with array operations.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Symbols ``0..size-1`` of a sequence, split by one bit per level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for level in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            bits = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            bits.view(np.uint8)[: len(packed)] = packed
            count = np.bitwise_count(bits)
            before = np.cumsum(count, dtype=np.int64) - count
            self.levels.append((level, bits, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begin = self._sink(np.arange(size), np.zeros(size, np.int64))

    def _sink(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Follow each position down the branch of its symbol."""
        for level, bits, before, zeros in self.levels:
            block = position >> 6
            below = bits[block] & ((np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(below)
            position = np.where(symbol >> level & 1, zeros + ones, position - ones)
        return position

    def count(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._sink(symbol, position) - self.begin[symbol]


class FMIndex:
    """Index of a sequence of non-negative symbols for stretches of at most ``depth`` symbols.

    The sequence ends with 0, which no stretch contains.
    """

    def __init__(self, sequence: np.ndarray, depth: int):
        n = len(sequence)
        rank, length = np.unique(sequence, return_inverse=True)[1], 1
        while length < depth:  # order by twice as many symbols each time
            following = np.concatenate([rank[length:] + 1, np.zeros(min(length, n), np.int64)])
            rank, length = np.unique(rank * (n + 1) + following, return_inverse=True)[1], 2 * length
        order = np.argsort(rank, kind="stable")
        size = int(sequence.max(initial=0)) + 1
        self.sequence, self.depth = sequence, depth
        self.smaller = np.cumsum(np.bincount(sequence, minlength=size)) - np.bincount(sequence, minlength=size)
        self.tree = WaveletTree(sequence[order - 1], size)

    def repeated(self, start: np.ndarray, times: int = 2) -> np.ndarray:
        """Matching statistics of the stretches of ``depth`` symbols from each ``start`` on.

        Each is searched backwards for as long as it occurs ``times`` times; the
        result is the number of symbols reached.
        """
        reached = np.zeros(len(start), np.int64)
        live = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.sequence))
        for step in range(self.depth - 1, -1, -1):
            symbol = self.sequence[start[live] + step]
            low, high = (self.smaller[symbol] + self.tree.count(symbol, x) for x in (low, high))
            often = high - low >= times
            live, low, high = live[often], low[often], high[often]
            reached[live] += 1
        return reached
