"""Word shingle sets, stored as 64-bit hashes, and their MinHash signatures."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from snapshotlake.llm.texts import (
    Texts,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle hashes per text: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build the set of distinct ``width``-word shingles of each ASCII-lowercased text.

        A text with fewer words yields one shingle of all its words, or none if it has no words.
        """
        words = texts.lowered().words()
        lengths = np.diff(words.bounds)
        shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        hashes = mix64(
            window_hashes(padded, width)[concat_ranges(starts, shingle_counts)]
        )
        bounds = sizes_to_bounds(shingle_counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[bounds[:-1][shingle_counts > 0]] = True
        unique_indices = np.flatnonzero(is_run_start)
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of each set with the corresponding set in ``other``."""
        left, right = (
            np.split(sets.hashes, sets.bounds[1:])[:-1] for sets in (self, other)
        )
        intersections = (
            np.intersect1d(*pair, assume_unique=True) for pair in zip(left, right)
        )
        return np.fromiter(map(len, intersections), np.int64)

    def min_hashes(self, num_perm: int) -> np.ndarray:
        """Return MinHash signatures over ``num_perm`` permutations, one row per non-empty set."""
        values = self.hashes.astype(np.uint32)
        starts = self.bounds[:-1][self.sizes > 0]
        multipliers = (
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.empty((num_perm, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, signatures, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return signatures.T
