"""An FM-index (Ferragina and Manzini, 2000) over one shard's symbols, with vectorized multi-phrase search."""

import numpy as np

from telegrid.llm.batches import sizes_to_offsets, concat_ranges, run_starts

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling: each iteration doubles the compared length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    rank = symbols.astype(np.int64)
    length = 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + length, size - 1)]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        starts = run_starts(keys[sort_order])
        sizes = np.diff(starts, append=len(keys))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        length = 2 * length
    return suffix_array


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Wavelet tree with one bit vector per level. Uses the wavelet matrix layout, which needs no node boundaries."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        starts = run_starts(symbols)
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must be present in the tree."""
        for shift, level in self._levels:
            positions = _descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level[positions]
            symbols = 2 * symbols + bits
            positions = _descend(level, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


def _descend(level: BitVector, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(bits, level.n_zeros + ones, positions - ones)


class FMIndex:
    """Phrase index over positive integer symbols. Discards the input and stores only a sample of its suffix array."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._first_rows = sizes_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(
            symbols[suffix_array - 1], len(self._first_rows) - 1
        )
        is_sampled = suffix_array % sample_interval == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase ``symbols[start:end]``.

        Runs backward search on all phrases at once. Symbols missing from the index must be passed as negative values.
        """
        bounds = np.repeat([[0], [self._first_rows[-1]]], len(starts), axis=1)
        unknown_counts = sizes_to_offsets(symbols < 0)
        bounds[1, unknown_counts[ends] > unknown_counts[starts]] = 0
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (bounds[0, active] < bounds[1, active])
                & (ends[active] - n_matched > starts[active])
            ]
        ):
            n_matched += 1
            query_symbols = symbols[ends[active] - n_matched]
            bounds[:, active] = self._first_rows[query_symbols] + self._preceding.rank(
                query_symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix in the given row ranges by following the LF mapping to a sampled row."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
