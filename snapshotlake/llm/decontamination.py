"""Detect documents contaminated with benchmark items.

Documents are fingerprinted with SimHash over sliding windows sized to the benchmark items. A Hamming
index retrieves all item windows within a given radius, and each candidate is verified against the
actual words. Enough of each item's shingles are also indexed that every copy must contain one, so
there are no false negatives. Matching ignores case and punctuation. Documents are never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snapshotlake.llm.simhash import HammingIndex, SlidingSimHash
from snapshotlake.llm.tables import unpack_rows, pack_row
from snapshotlake.llm.tasks import WorkerSingleton, map_texts
from snapshotlake.llm.texts import Texts, Words, list_column
from snapshotlake.sources.scratch import materialize, materialized

_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "similarity": pa.float64()})
)
_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class LeakRule:
    """Match thresholds and candidate search settings for contamination detection.

    ``similarity`` is the minimum fraction of an item's shingle weight that a single item-sized span
    of the document must contain. A shingle's weight is its length divided by the number of items
    containing it, which down-weights prompts shared by many items. Items shorter than
    ``min_item_words`` words are skipped because they match by chance. A smaller ``radius`` with
    fewer ``hamming_blocks`` yields far fewer candidates, which matters for very large benchmarks.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    min_item_words: int = 5
    radius: int = 7
    hamming_blocks: int = 4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_words: int = 200_000,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``similarity`` of each benchmark item found in the text.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. It is broadcast in blocks
    of about ``block_words`` words, with one pass over the documents per block. Null texts have no
    matches, null items are skipped, and duplicate items are reported once.
    """
    results_df = _search_benchmark_blocks(documents, benchmark, rule, block_words)
    return unpack_rows(results_df.select("row", struct("leaks").alias("added")))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_words: int = 200_000,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    results_df = _search_benchmark_blocks(documents, benchmark, rule, block_words)
    return results_df.where(size("leaks") == 0).select("row.*")


def _search_benchmark_blocks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule, block_words: int
) -> DataFrame:
    results_df = documents.select(
        pack_row(), array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    with materialized(_build_weighted_items(benchmark, rule)) as items:
        num_blocks = math.ceil(
            (items.agg(F.sum(size("words"))).first()[0] or 0) / block_words
        )
        for block in range(num_blocks):
            block_df = items.where(
                pmod(xxhash64("item_id", "words"), lit(num_blocks)) == block
            )
            leaks = sort_array(concat("leaks", _match_benchmark_items(block_df, rule)))
            results_df = (materialize(results_df) if block else results_df).withColumn(
                "leaks", leaks
            )
    return results_df


def _match_benchmark_items(items: DataFrame, rule: LeakRule) -> Column:
    index = WorkerSingleton(
        items.sparkSession, partial(_ItemIndex, rule), items.toArrow()
    )
    return map_texts(lambda texts: index.get().leaks(texts), _LEAKS_SCHEMA, "row.text")


def _build_weighted_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Deduplicate items and return each item's ``words`` and distinct weighted ``shingles``."""

    def tokenize(texts: Texts) -> pa.Array:
        words = _normalize_words(texts)
        tokens = list_column(words.bounds, words.strings().cast(pa.binary()))
        shingles = [
            sorted({*_shingles(item, rule.shingle_words)})
            for item in tokens.to_pylist()
        ]
        return pa.StructArray.from_arrays(
            [tokens, pa.array(shingles, tokens.type)], ["words", "set"]
        )

    tokenized = map_texts(
        tokenize, "struct<words: array<binary>, set: array<binary>>", "text"
    )
    shingles_df = (
        benchmark.select(col("item_id").cast("bigint"), tokenized.alias("parts"))
        .where(size("parts.words") >= max(rule.min_item_words, 1))
        .distinct()
        .select(
            "item_id", "parts.words", posexplode("parts.set").alias("place", "shingle")
        )
        .withColumn("item", xxhash64("words"))
        # Keep the word array on only one row per item to reduce shuffle size.
        .withColumn("words", when(col("place") == 0, col("words")))
    )
    weight = F.length("shingle") / count("*")
    weighted_df = shingles_df.join(
        shingles_df.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )
    return weighted_df.groupBy("item_id", "item").agg(
        F.max("words").alias("words"),
        sort_array(collect_list(struct("shingle", "weight"))).alias("shingles"),
    )


class _ItemIndex:
    """Window index for a block of items, with one Hamming index per window size and radius."""

    def __init__(self, rule: LeakRule, items: pa.Table):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._weights = [
            {entry["shingle"]: entry["weight"] for entry in item.as_py()}
            for item in items["shingles"]
        ]
        word_lists = items["words"].to_pylist()
        texts = pa.array([b" ".join(words) for words in word_lists], pa.binary())
        words = Texts.of(texts).words()
        self._lengths = np.diff(words.bounds).tolist()

        windows: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for item, length in enumerate(self._lengths):
            for width, offset in _item_windows(length):
                windows.setdefault((width, rule.radius), []).append((item, offset))
            for width, offset in _exact_windows(
                word_lists[item], self._weights[item], rule
            ):
                windows.setdefault((width, 0), []).append((item, offset))
        self._widest = max((width for width, _ in windows), default=1)
        self._indexes = {}
        simhash = SlidingSimHash(words.hashes(), _word_weights(words), self._widest)
        for (width, radius), locations in windows.items():
            item_indices, offsets = np.array(locations).T
            fingerprints = simhash.fingerprints(width)[
                words.bounds[item_indices] + offsets
            ]
            index = HammingIndex(
                fingerprints, radius, rule.hamming_blocks if radius else 1
            )
            self._indexes[width, radius] = (index, item_indices, offsets)

    def leaks(self, texts: Texts) -> pa.Array:
        """Return the matching items for each text, with the highest similarity per item."""
        words = _normalize_words(texts)
        matches: list[dict] = [{} for _ in range(len(texts))]
        for row, item, start in set(self._candidates(words)):
            best_score = matches[row].get(self._ids[item], 0.0)
            score = (
                self._share(words, row, item, start) if best_score < 1 else best_score
            )
            if score >= self._rule.similarity:
                matches[row][self._ids[item]] = max(best_score, score)
        return pa.array([list(leaks.items()) for leaks in matches], _LEAKS_ARROW_TYPE)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied start word) for each Hamming index match."""
        hashes = words.hashes()
        weights = _word_weights(words)
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE + self._widest)
            simhash = SlidingSimHash(hashes[batch], weights[batch], self._widest)
            for (width, _), (index, item_indices, offsets) in self._indexes.items():
                for queries, hits in index.near(
                    simhash.fingerprints(width)[:_WINDOW_BATCH_SIZE]
                ):
                    starts = batch_start + queries
                    rows = np.searchsorted(words.bounds, starts, "right") - 1
                    candidates = np.column_stack(
                        [rows, item_indices[hits], starts - offsets[hits]]
                    )
                    yield from map(
                        tuple,
                        candidates[starts + width <= words.bounds[rows + 1]].tolist(),
                    )

    def _share(self, words: Words, row: int, item: int, start: int) -> float:
        """Return the item's highest weighted shingle containment in any span around ``start``.

        Spans are about 1.5 times the item's length to allow for inserted words.
        """
        length = self._lengths[item]
        weights = self._weights[item]
        width = min(self._rule.shingle_words, length)
        max_distance = length + 2 * (length // 4) - width
        low = max(start - max_distance, words.bounds[row])
        high = min(start + length + max_distance, words.bounds[row + 1])
        offsets = zip(
            words.starts[low:high].tolist(), words.stops[low:high].tolist(), strict=True
        )
        buffer = words.data.data
        shingles = _shingles([buffer[a:b] for a, b in offsets], width)
        hits = [i for i, shingle in enumerate(shingles) if shingle in weights]
        max_weight = 0.0
        prev_stop = 0
        for first, position in enumerate(hits):
            if (stop := bisect_right(hits, position + max_distance)) > prev_stop:
                matched, prev_stop = {shingles[i] for i in hits[first:stop]}, stop
                max_weight = max(
                    max_weight, math.fsum(weights[shingle] for shingle in matched)
                )
        return max_weight / math.fsum(weights.values())


def _item_windows(length: int) -> Iterator[tuple[int, int]]:
    """Yield the (width, offset) of each window to index for an item of ``length`` words.

    Lengths are rounded down to 1, 2, 3, 4, 6, 8, 12, 16, ... to limit the number of window sizes
    computed per document. Half-width windows still match exactly next to an edit or truncation.
    """
    dropped_bits = max(length.bit_length() - 2, 0)
    width = length >> dropped_bits << dropped_bits
    yield from ((width, offset) for offset in range(length - width + 1))
    if width >= 16:
        half = width // 2
        last_offset = length - width // 2
        yield from (
            (half, offset)
            for offset in [*range(0, last_offset, half // 2), last_offset]
        )


def _exact_windows(
    words: Sequence[bytes], weights: dict[bytes, float], rule: LeakRule
) -> Iterator[tuple[int, int]]:
    """Yield the (width, offset) of an item's highest-weight shingles (prefix filtering).

    Stops once the remaining shingles alone cannot reach the similarity threshold.
    """
    width = min(rule.shingle_words, len(words))
    offsets = {shingle: i for i, shingle in enumerate(_shingles(words, width))}
    # The epsilon prevents rounding errors from dropping a shingle needed for a borderline match.
    weight_budget = (1 - rule.similarity + 1e-9) * math.fsum(weights.values())
    for shingle in sorted(weights, key=weights.get, reverse=True):
        yield width, offsets[shingle]
        weight_budget -= weights[shingle]
        if weight_budget < 0:
            break


def _normalize_words(texts: Texts) -> Words:
    """Tokenize texts into case-folded words, dropping whitespace and punctuation."""
    casefolded = [text.decode(errors="replace").casefold() for text in texts]
    normalized = Texts.of(pa.array(casefolded, pa.string()))
    data = normalized.data
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, Latin-1 symbols start with C2, and general and CJK punctuation with E2 80 and E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data[:-1] - 0xE2 < 2) & (data[1:] == 0x80))
    word_mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
        False
    )
    return normalized.words(word_mask)


def _word_weights(words: Words) -> np.ndarray:
    """Weight words from 1 to 3 by length so short, common words do not dominate fingerprints."""
    return np.minimum((words.stops - words.starts + 2) // 3, 3)


def _shingles(words: Sequence[bytes], width: int) -> list[bytes]:
    return [
        b" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
