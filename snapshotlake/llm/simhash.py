"""SimHash fingerprints of sliding word windows, and an exact Hamming-radius index over them."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from snapshotlake.llm.texts import sizes_to_bounds, mix64, concat_ranges, chunk_by_size

_BITS = 64
_TABLE_BITS = 22
_CANDIDATE_BATCH_SIZE = 2**18


class SlidingSimHash:
    """Computes the SimHash of any word window from prefix sums of weighted bit votes."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_width: int):
        # Pack several counters into each uint64 to add them at once. Carries between counters
        # cancel when prefix sums are subtracted, as long as one window's votes fit in a counter.
        self._counter = np.min_scalar_type(max_width * int(weights.max(initial=1)))
        bits = np.unpackbits(mix64(hashes).view(np.uint8)).astype(
            self._counter, copy=False
        )
        votes = (
            bits.reshape(-1, _BITS).view(np.uint64) * weights.astype(np.uint64)[:, None]
        )
        self._votes = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes[1:])
        self._weights = sizes_to_bounds(weights)

    def fingerprints(self, width: int) -> np.ndarray:
        """Return each ``width``-word window's fingerprint, by weighted majority vote per bit."""
        votes = (self._votes[width:] - self._votes[:-width]).view(self._counter)
        thresholds = ((self._weights[width:] - self._weights[:-width]) >> 1).astype(
            self._counter
        )
        return np.packbits(votes > thresholds[:, None]).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Uses multi-index hashing (Norouzi et al., 2012). Fingerprints are split into blocks, and any two
    within the radius differ by at most ``radius // blocks`` bits in some block. Each fingerprint is
    indexed under all such variants of its blocks, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, end in pairwise(
            _BITS * block // blocks for block in range(blocks + 1)
        ):
            bits = [1 << bit for bit in range(min(end - shift, _TABLE_BITS))]
            flips = [
                sum(c)
                for n in range(radius // blocks + 1)
                for c in combinations(bits, n)
            ]
            mask = sum(bits)
            keys = (
                ((fingerprints >> shift) & mask).view(np.int64)[:, None] ^ flips
            ).ravel()
            postings = (np.argsort(keys) // len(flips)).astype(np.int32)
            bounds = sizes_to_bounds(np.bincount(keys, minlength=mask + 1)).astype(
                np.int32
            )
            self._tables.append((shift, mask, np.diff(bounds) > 0, bounds, postings))

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches in batches of (query indices, fingerprint indices). Pairs may repeat."""
        for shift, mask, occupied, bounds, postings in self._tables:
            keys = ((queries >> shift) & mask).view(np.int64)
            hits = np.flatnonzero(occupied[keys])
            keys = keys[hits]
            starts = bounds[keys]
            counts = bounds[keys + 1] - starts
            for batch in chunk_by_size(counts, _CANDIDATE_BATCH_SIZE):
                query_ids = np.repeat(hits[batch], counts[batch])
                entry_ids = postings[concat_ranges(starts[batch], counts[batch])]
                distances = np.bitwise_count(
                    queries[query_ids] ^ self._fingerprints.take(entry_ids)
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield query_ids[matches], entry_ids[matches]
