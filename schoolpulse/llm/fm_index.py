"""An FM-index over the words of one shard, with vectorized multi-phrase search.

Follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
Burrows-Wheeler transform (BWT) is stored in a wavelet tree with the level-wise layout of Claude
and Navarro, "The Wavelet Matrix" (2012). Levels start at the least significant bit, so they end in
symbol order, and traversing them for a row yields ``C[symbol] + rank(symbol, row)`` directly.
"""

from dataclasses import dataclass

import numpy as np

from schoolpulse.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

# Suffix array sampling interval. Locating an occurrence takes fewer steps than this.
SAMPLE_STEP = 16


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.ones = self._before[-1]

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBits":
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed + bytes(8 - len(packed) % 8))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


@dataclass(frozen=True)
class FMIndex:
    """An FM-index over a sequence of positive integers. The original sequence is not stored."""

    rows: int
    levels: list[RankedBits]
    sampled: RankedBits
    samples: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "FMIndex":
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        bwt, levels = terminated[suffixes - 1], []
        for level in range(int(terminated.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            levels.append(RankedBits.of(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        is_sampled = suffixes % SAMPLE_STEP == 0
        return cls(
            len(terminated), levels, RankedBits.of(is_sampled), suffixes[is_sampled]
        )

    def find(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match, using backward search.

        Phrase ``p`` is ``symbols[offsets[p]:offsets[p + 1]]`` and must be non-empty. Symbols that
        are absent from the indexed sequence must be passed as 0.
        """
        lengths = np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.where(np.minimum.reduceat(symbols, offsets[:-1]) > 0, self.rows, 0)
        active, match_length = np.flatnonzero(high), 0
        while len(active):
            match_length += 1
            next_symbols = symbols[offsets[active + 1] - match_length]
            low[active], high[active] = self._step_back(
                np.stack([low[active], high[active]]), next_symbols
            )
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return parent_indices(high - low), self._locate(concat_ranges(low, high - low))

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows`` for ``symbols``, defaulting to each row's BWT symbol."""
        for level, bits in enumerate(self.levels):
            is_one = bits[rows] if symbols is None else symbols >> level & 1 == 1
            ones = bits.rank(rows)
            rows = np.where(is_one, self.rows - bits.ones + ones, rows - ones)
        return rows

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0 sentinel.

    Uses prefix doubling: each pass sorts only the suffixes still tied, on a prefix twice as long.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    suffixes = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        starts = suffixes[tied]
        keys, order = _sort_with_indices(
            ranks[starts] * base + ranks.take(starts + prefix_len, mode="clip")
        )
        suffixes[tied] = starts = starts[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len = 2 * prefix_len
    return suffixes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Indices are packed into spare key bits when they fit, since sort is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
