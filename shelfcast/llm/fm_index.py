"""A word-level FM-index (Ferragina and Manzini, 2000) over one shard, with batched pattern search."""

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level, in the pointerless wavelet matrix layout.

    Each level stably partitions the symbols by one bit, zeros first, starting at the least significant bit, so the
    leaves are sorted by symbol. Traversing from a position to its leaf therefore gives the symbol's rank at that
    position plus the count of all smaller symbols, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[RankBitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << level) != 0
            zero_bit_symbols = symbols.compress(~is_one)
            self._levels.append((RankBitVector(is_one), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(is_one)])

    def leaf_positions(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for the given symbol, defaulting to the symbol stored there."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_one = bits[positions] if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A full-text index over positive symbols, backed by a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each slice of ``symbols`` and return its first suffix array row and match count.

        Non-positive symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for num_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > num_matched) & (low[active] < high[active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            in_alphabet = (query_symbols > 0) & (query_symbols <= self._largest)
            low[active] = self._preceding.leaf_positions(low[active], query_symbols)
            high[active] = np.where(
                in_alphabet,
                self._preceding.leaf_positions(high[active], query_symbols),
                low[active],
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf_positions(rows[~is_sampled])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling over tied groups. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
        is_group_start = run_start_mask(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
