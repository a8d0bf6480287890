"""Byte-level exact substring deduplication of a corpus, using one suffix array per shard."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapshotlake.llm.passages import (
    RepeatFinder,
    flatten_spans,
    with_repeated_spans,
    remove_byte_ranges,
)
from snapshotlake.llm.suffix_array import (
    build_lcp_array,
    search_suffix_array,
    build_suffix_array,
)
from snapshotlake.llm.tasks import map_texts
from snapshotlake.llm.texts import (
    Texts,
    bounds_to_text_indices,
    chunk_by_size,
    full_window_mask,
)

# Maximum number of shards that one anchor's passages can fill before the anchor is split.
_SHARDS_PER_BLOCK = 4


def remove_repeated_bytes(
    documents: DataFrame, width: int = 400, text: str = "text", shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of ``width`` bytes that occurs more than once in the corpus.

    Adds ``spans``, the maximal removed ranges as UTF-8 byte offsets, and ``remainder``, the
    remaining bytes; a range may split a multibyte character. All occurrences are removed, including
    overlapping ones and those within the same document. Matches never cross document boundaries.
    Null text is treated as empty, text shorter than ``width`` is left unchanged, and duplicate rows
    count as separate occurrences.
    """
    finder = _SuffixArrayRepeatFinder(width, shard_bytes * _SHARDS_PER_BLOCK)
    spans_df = with_repeated_spans(documents, text, finder)
    return spans_df.withColumn(
        "remainder", map_texts(_remove_spans, "binary", text, "spans")
    )


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    rows, span_offsets = flatten_spans(spans)
    return remove_byte_ranges(texts, rows, *(span_offsets + texts.bounds[rows]))


@dataclass(frozen=True)
class _SuffixArrayRepeatFinder(RepeatFinder):
    """Find byte-level repeats by sharding each block and merging shards that share an anchor."""

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return texts.data, texts.bounds

    def excerpts(
        self, texts: Texts, rows: np.ndarray, spans: np.ndarray
    ) -> list[bytes]:
        raw = texts.data.tobytes()
        return [
            raw[start:stop] for start, stop in (spans + texts.bounds[rows]).T.tolist()
        ]

    def search(
        self, passages: pa.Array, copies: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        texts = Texts.of(passages)
        shards = [
            _Shard(texts[chunk], chunk.start, copies[chunk], anchors[chunk], self.width)
            for chunk in chunk_by_size(
                np.diff(texts.bounds), self.block_symbols // _SHARDS_PER_BLOCK
            )
        ]
        for left, right in combinations(shards, 2):
            if left.anchors[-1] == right.anchors[0]:
                left.merge(right)
        return np.concatenate([shard.spans() for shard in shards])


class _Shard:
    """Consecutive passages with a suffix array of their windows and a mask of known duplicates."""

    def __init__(
        self,
        texts: Texts,
        first_row: int,
        copies: np.ndarray,
        anchors: np.ndarray,
        width: int,
    ):
        self.texts = texts
        self.first_row = first_row
        self.anchors = anchors
        self.width = width
        suffix_array = build_suffix_array(texts.data)
        # Adjacent sorted suffixes get the same group id if their first ``width`` bytes match.
        group_ids = np.cumsum(build_lcp_array(texts.data, suffix_array, width) < width)

        # Exclude suffixes whose first ``width`` bytes cross a passage boundary.
        window_indices = np.flatnonzero(
            full_window_mask(texts.bounds, width)[suffix_array]
        )
        self.order = suffix_array[window_indices]
        group_ids = group_ids[window_indices]
        occurrences = np.bincount(
            group_ids, np.repeat(copies, np.diff(texts.bounds))[self.order]
        )
        self.repeated = np.zeros(len(suffix_array), bool)
        self.repeated[self.order] = occurrences[group_ids] > 1

    def merge(self, other: "_Shard") -> None:
        """Mark duplicate windows in both shards. ``other`` starts with this shard's last anchor."""
        last_anchor_start = self.texts.bounds[
            np.searchsorted(self.anchors, self.anchors[-1])
        ]
        probes = self.order[self.order >= last_anchor_start]
        matches = search_suffix_array(
            other.texts.data, other.order, self.texts.data, probes, self.width
        )
        self.repeated[probes[matches >= 0]] = other.repeated[matches[matches >= 0]] = (
            True
        )

    def spans(self) -> np.ndarray:
        """Return the passage index and the start and stop offsets of each repeated window."""
        starts = np.flatnonzero(self.repeated)
        rows = bounds_to_text_indices(np.searchsorted(starts, self.texts.bounds))
        starts -= self.texts.bounds[rows]
        return np.column_stack([self.first_row + rows, starts, starts + self.width])
