"""An FM-index over a sequence of symbols (Ferragina and Manzini, 2000).

All methods are vectorised over their array arguments.
"""

import numpy as np

from edgetally.llm.arrays import lengths_to_offsets, run_starts

# Terminates the sequence and must not occur anywhere else.
SENTINEL = 0


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (wavelet matrix; Claude and Navarro, 2012).

    Each level stably partitions the symbols by one bit, zeros first, starting at the lowest bit, so
    the symbols are sorted after the last level. Following a position down the levels therefore
    gives the number of smaller symbols plus the symbol's rank, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.get(positions) if symbols is None else symbols >> level & 1 == 1
            )
            ones = bits.rank(positions)
            positions = np.where(is_one, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """A Burrows-Wheeler transform and a suffix array sampled at every n-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray, ends: np.ndarray, lengths: np.ndarray):
        """Return each pattern's first matching row and match count, using backward search.

        Pattern ``i`` is the ``lengths[i]`` symbols of ``patterns`` before ``ends[i]``. Negative
        values represent symbols that do not occur in the indexed sequence.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbols = patterns[ends[active] - step]
            low[active] = self._transform.sorted_rank(low[active], symbols)
            upper = self._transform.sorted_rank(high[active], symbols)
            high[active] = np.where(symbols < 0, low[active], upper)
            active = active[(low[active] < high[active]) & (lengths[active] > step)]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self._sampled.get(rows)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.sorted_rank(rows[~found])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    padded = np.pad(symbols.astype(np.int64), (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits | padded[shift : shift + size]

    suffixes = np.arange(size)
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        tied = suffixes[rows] = suffixes[rows][order]
        is_start = run_starts(keys[order])
        rank[tied] = np.maximum.accumulate(rows * is_start)
        is_tied = ~(is_start & np.append(is_start[1:], True))
        rows, tied = rows[is_tied], tied[is_tied]
        keys = rank[tied] * size + rank[tied + prefix_length]
        prefix_length *= 2
    return suffixes
