"""A bounded cache of per-word results that reduces most tokenization work to a lookup."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapshotlake.llm.texts import Texts, Words

# Recommended amount of text per lookup, to amortize per-call overhead that grows with the cache.
LOOKUP_BYTES = 2**21


class WordCache:
    """Caches the results of ``compute`` for the first words seen, up to ``capacity_bytes``.

    Frequent words appear early, so a full cache stops accepting entries instead of evicting. Words
    are looked up by hash and then compared, so hash collisions never produce a wrong result.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity_bytes: int = 2**25
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([b""], pa.large_binary())
        self._results = compute([""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def lookup(self, words: Words) -> pa.Array:
        """Return the result for each word, computing it on a cache miss."""
        encoded = words.strings().dictionary_encode()
        distinct = Texts.of(encoded.dictionary)
        hashes = Words(
            distinct.data, distinct.bounds[:-1], distinct.bounds[1:], None
        ).hashes()
        order = np.argsort(hashes)
        hashes = hashes[order]
        distinct = encoded.dictionary.take(order)

        slots = np.searchsorted(self._hashes, hashes)
        rows = self._rows[slots]
        is_cached = pc.equal(self._words.take(rows), distinct).to_numpy(
            zero_copy_only=False
        )
        new_words = distinct.filter(~is_cached)
        new_results = self._compute(
            [word.decode(errors="replace") for word in Texts.of(new_words)]
        )
        results = pa.concat_arrays([self._results.take(rows[is_cached]), new_results])
        self._remember(slots[~is_cached], hashes[~is_cached], new_words, new_results)

        result_indices = np.empty_like(order)
        result_indices[np.append(order[is_cached], order[~is_cached])] = np.arange(
            len(order)
        )
        return results.take(result_indices[encoded.indices.to_numpy()])

    def _remember(
        self, slots: np.ndarray, hashes: np.ndarray, words: pa.Array, results: pa.Array
    ) -> None:
        cache_arrays = (self._words, self._results, self._hashes, self._rows)
        if (
            len(words)
            and sum(array.nbytes for array in cache_arrays) < self._capacity_bytes
        ):
            self._rows = np.insert(
                self._rows, slots, len(self._words) + np.arange(len(words))
            )
            self._hashes = np.insert(self._hashes, slots, hashes)
            self._words = pa.concat_arrays([self._words, words])
            self._results = pa.concat_arrays([self._results, results])
