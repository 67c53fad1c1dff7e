"""An FM-index over symbol sequences (Ferragina and Manzini, 2000) with vectorized search.

Instead of the sequences or their suffix array, the index stores a wavelet tree of the
Burrows-Wheeler transform, whose size in bits is close to the entropy of the symbols.
"""

import numpy as np

from countywise.llm.arrays import to_offsets

_END = 0


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = to_offsets(np.bitwise_count(self._words))
        self.nbytes = self._words.nbytes + self._before.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask
        )


class WaveletTree:
    """A wavelet tree balanced by symbol frequency, so frequent symbols use fewer bits."""

    def __init__(self, symbols: np.ndarray):
        self._below = offsets = to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = offsets[high] - offsets[low]
            n_nodes = n_nodes + len(low)
            splits = np.clip(
                np.searchsorted(offsets, offsets[low] + sizes // 2), low + 1, high - 1
            )
            bits = symbols >= np.repeat(splits.astype(symbols.dtype), sizes)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((bits, sizes, splits, children))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low, high = low[is_internal], high[is_internal]
        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.bits = RankBitVector(bits)
        self._starts = to_offsets(sizes)
        self._ones_before = self.bits.ones_before(self._starts)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Apply LF mapping per column: count smaller symbols plus equal ones before a position."""
        result = np.empty_like(positions)
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(queries):
            ones = self.bits.ones_before(self._starts.take(nodes) + positions)
            ones -= self._ones_before.take(nodes)
            is_right = symbols >= self._splits.take(nodes)
            zeros = positions - ones
            positions = zeros + (ones - zeros) * is_right
            nodes = self._children.take(2 * nodes + is_right)
            if len(done := np.flatnonzero(nodes < 0)):
                result[:, queries[done]] = (
                    positions[:, done] + self._below[symbols[done]]
                )
                active = np.flatnonzero(nodes >= 0)
                queries = queries[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return result


class FmIndex:
    """An index of positive ``symbols``, split by ``sizes``. ``doubled`` sequences count twice."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, doubled: np.ndarray):
        text = np.insert(symbols, np.cumsum(sizes), _END)
        suffixes = _suffix_array(text, int(sizes.max()) + 1)
        self.tree = WaveletTree(text[suffixes - 1])
        self._doubled = RankBitVector(np.repeat(doubled, sizes + 1)[suffixes])
        self._rows = len(text)

    def matching_statistics(
        self, symbols: np.ndarray, min_starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest repeated substring ending at each of ``ends``.

        Matches must occur at least twice in the index and cannot start before ``min_starts``.
        Each backward search step narrows a suffix array interval.
        """
        lengths = np.zeros(len(ends), np.int64)
        queries = np.flatnonzero(ends > min_starts)
        intervals = np.repeat([[0], [self._rows]], len(queries), axis=1)
        length = 0
        while len(queries):
            length += 1
            starts = ends[queries] - length
            intervals = self.tree.sorted_positions(symbols[starts], intervals)
            weighted_bounds = intervals + self._doubled.ones_before(intervals)
            is_repeated = weighted_bounds[1] - weighted_bounds[0] > 1
            lengths[queries[is_repeated]] = length
            active = np.flatnonzero(is_repeated & (starts > min_starts[queries]))
            queries = queries[active]
            intervals = intervals.take(active, axis=1)
        return lengths

    def repeats(
        self, symbols: np.ndarray, sizes: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(sequence, start, end)`` spans covering all repeats of ``min_length`` or more.

        Match starts are non-decreasing in the end position, so end positions are searched by
        bisection. A range is pruned once it cannot contain a new start or a sufficiently long
        match.
        """
        offsets = to_offsets(sizes)
        sequence_ids = np.arange(len(sizes))
        ends = offsets[1:]
        low = offsets[:-1] + min_length - 1
        low_start = offsets[:-1]
        high = high_start = ends
        matches = []
        while len(ends):
            starts = ends - self.matching_statistics(symbols, low_start, ends)
            matches.append(
                np.stack([sequence_ids, starts, ends])[:, ends - starts >= min_length]
            )
            lower = np.stack([sequence_ids, low, low_start, ends, starts])
            upper = np.stack([sequence_ids, ends, starts, high, high_start])
            _, low, low_start, high, high_start = halves = np.hstack([lower, upper])
            np.maximum(low, low_start + min_length - 1, out=low)
            is_active = (high - low > 1) & (low_start < high_start)
            sequence_ids, low, low_start, high, high_start = halves[:, is_active]
            ends = (low + high) // 2
        sequence_ids, starts, ends = np.hstack(matches)
        return (
            sequence_ids,
            starts - offsets[sequence_ids],
            ends - offsets[sequence_ids],
        )


def _suffix_array(text: np.ndarray, max_length: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. Unique sentinels stop comparisons at sequence ends."""
    is_end = text == _END
    ranks = np.where(
        is_end, np.cumsum(is_end), text + np.int64(np.count_nonzero(is_end))
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= max_length:
            return order
        keys = keys[order]
        ranks[order] = to_offsets(keys[1:] != keys[:-1])
