"""Compressed FM-index (Ferragina and Manzini, 2000) over the word IDs of a single shard."""

import numpy as np

from snapshotlake.llm.suffix_array import build_suffix_array
from snapshotlake.llm.texts import sizes_to_bounds

SEPARATOR = 0


class WaveletTree:
    """Answers rank queries over a symbol sequence without storing the sequence itself.

    Each node splits its symbols by total frequency rather than alphabet size, so frequent symbols
    have short paths and the tree's size in bits is close to the entropy of the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_bounds(np.bincount(sequence, minlength=2))
        self._depths = np.zeros(len(self.smaller) - 1, np.int8)
        bits, splits, sizes, children = [], [], [], []
        # Each node on the current level covers the symbol range [low, high).
        lows = np.array([0])
        highs = np.array([len(self._depths)])
        while len(lows):
            midpoints = (self.smaller[lows] + self.smaller[highs]) // 2
            splits.append(
                np.searchsorted(self.smaller, midpoints).clip(lows + 1, highs - 1)
            )
            sizes.append(self.smaller[highs] - self.smaller[lows])
            bits.append(
                sequence >= np.repeat(splits[-1].astype(sequence.dtype), sizes[-1])
            )

            sequence = np.concatenate(
                [sequence.compress(~bits[-1]), sequence.compress(bits[-1])]
            )
            lows = np.append(lows, splits[-1])
            highs = np.append(splits[-1], highs)
            is_internal = highs - lows > 1
            children.append(
                (sum(map(len, splits)) + np.cumsum(is_internal) - 1).reshape(2, -1).T
            )
            self._depths[lows[~is_internal]] = len(splits)
            sequence = sequence[
                np.repeat(is_internal, self.smaller[highs] - self.smaller[lows])
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._word_ones = sizes_to_bounds(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._offsets = sizes_to_bounds(np.concatenate(sizes))
        self._node_ones = self._ones_before(self._offsets)

    @property
    def bits(self) -> int:
        """Total size of the tree's bit vectors, in bits."""
        return int(self._offsets[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        # Sort by descending leaf depth so the active queries always form a prefix.
        order = np.argsort(-self._depths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        nodes = np.zeros(len(symbols), np.int64)
        for num_active in (
            len(symbols) - np.cumsum(np.bincount(self._depths[symbols]))[:-1]
        ):
            nodes = nodes[:num_active]
            active_pos = positions[:, :num_active]
            go_right = symbols[:num_active] >= self._splits[nodes]
            ones = (
                self._ones_before(active_pos + self._offsets[nodes])
                - self._node_ones[nodes]
            )
            active_pos -= ones
            active_pos += go_right * (ones - active_pos)
            nodes = self._children[2 * nodes + go_right]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        preceding_bits = self._words[word_indices] << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._word_ones[word_indices] + np.bitwise_count(preceding_bits)


class FMIndex:
    """Burrows-Wheeler transform of ``SEPARATOR``-terminated texts, stored as a wavelet tree."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self.tree = WaveletTree(symbols[build_suffix_array(symbols) - 1])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in ``query`` ending just before ``ends[i]``.

        A match must occur at least ``min_counts[i]`` times in the index. ``query`` holds texts
        encoded with the index's symbols, each followed by ``SEPARATOR``. The backward searches are
        vectorized and advance one symbol per iteration.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.tile([[0], [self._size]], len(ends))
        while len(active):
            symbols = query[ends[active] - lengths[active] - 1]
            intervals = self.tree.smaller[symbols] + self.tree.rank(symbols, intervals)
            matched = (intervals[1] - intervals[0] >= min_counts[active]) & (
                symbols != SEPARATOR
            )
            active = active[matched]
            intervals = intervals.compress(matched, axis=1)
            lengths[active] += 1
        return lengths

    def long_matches(
        self, query: np.ndarray, min_len: int, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the start and end offsets of matches at least ``min_len`` symbols long.

        All maximal matches are included. ``min_counts`` is the minimum occurrence count for each
        text in ``query``. Match starts are non-decreasing in the end offset, so each text's end
        offsets are bisected, pruning those whose neighbors show that the match would be too short
        or contained in a known match.
        """
        ends = text_ends = np.flatnonzero(query == SEPARATOR)
        text_starts = np.append(0, ends + 1)[:-1]
        # Each column is a range of ends [low, high) with starts between min_start and max_start.
        pending = np.stack([text_starts + min_len, ends + 1, text_starts, ends + 1])
        matches = [np.empty((2, 0), np.int64)]
        while len(ends):
            text_indices = np.searchsorted(text_ends, ends)
            starts = ends - self.matching_statistics(
                query, ends, min_counts[text_indices]
            )
            matches.append(np.stack([starts, ends])[:, ends - starts >= min_len])
            low, high, min_start, max_start = pending
            next_low = np.maximum(ends + 1, starts + min_len)
            pending = np.hstack(
                [[low, ends, min_start, starts], [next_low, high, starts, max_start]]
            )
            pending = pending[:, (pending[0] < pending[1]) & (pending[2] < pending[3])]
            ends = (pending[0] + pending[1] - 1) // 2
        return np.hstack(matches)
