"""An FM-index over the word IDs of one shard, with vectorized phrase search."""

import numpy as np

from txnrisk.llm.arrays import counts_to_offsets, expand_group_indices

NO_SYMBOL = -1

_SUFFIX_SAMPLE_INTERVAL = 16


class FmIndex:
    """Stores the Burrows-Wheeler transform of positive `symbols` in a wavelet tree and samples every 16th position.

    The tree is stored level by level, least significant bit first, so the symbols are sorted after the last level.
    Traversing it for a symbol from a given row yields the count of smaller symbols plus the symbol's rank at that row,
    which is one backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % _SUFFIX_SAMPLE_INTERVAL == 0
        self._rows = len(text)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = text[suffix_array - 1]
        for level in range(int(text.max()).bit_length()):
            is_bit_set = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(is_bit_set))
            bwt = np.concatenate([bwt.compress(~is_bit_set), bwt.compress(is_bit_set)])

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and position. Each phrase is a row of text symbols padded with `NO_SYMBOL`."""
        active_indices = np.arange(len(phrases))
        ranges = np.tile([[0], [self._rows]], len(phrases))
        for column in phrases.T[::-1]:
            symbols = column[active_indices]
            ranges = np.where(
                symbols == NO_SYMBOL, ranges, self._step_back(ranges, symbols)
            )
            has_matches = ranges[0] < ranges[1]
            active_indices = active_indices[has_matches]
            ranges = ranges[:, has_matches]
        range_indices, offsets = expand_group_indices(ranges[1] - ranges[0])
        return active_indices[range_indices], self._locate(
            ranges[0, range_indices] + offsets
        )

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to `rows`, prepending `symbols` or, by default, the symbol that precedes each suffix."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(rows)
            rows = np.where(
                bits.at(rows) if symbols is None else symbols >> level & 1,
                bits.zeros + ranks,
                rows - ranks,
            )
        return rows

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a zero sentinel and contain no other zeros."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied_suffixes = tied_suffixes[order]
        is_group_start = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
        rank[tied_suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._from(positions) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ones_before[(positions >> 6) + 1] - np.bitwise_count(
            self._from(positions)
        )

    def _from(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
