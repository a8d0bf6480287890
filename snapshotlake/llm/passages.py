"""Shard a corpus so that identical windows are co-located, avoiding all-pairs shard comparisons.

The *anchor* of a window is the smallest hash among its long n-grams (its minimizer), so identical
windows have the same anchor. Consecutive windows with the same anchor form a *passage*. A passage
whose anchor occurs only once cannot contain a repeat. All others are sorted by anchor and passed,
in blocks of bounded size, to an exact index that detects repeats. Hashes only route passages.

Identical passages are deduplicated and shuffled once, with a count. A skewed anchor (one with too
many distinct passages, as at the boundary of a widely quoted text) is split by re-anchoring its
passages on longer n-grams.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    first,
    inline,
    lit,
    sort_array,
    struct,
)

from snapshotlake.llm.tables import Materializer, unpack_rows, pack_row, work_tables
from snapshotlake.llm.tasks import content_hash, map_texts, encode_utf8
from snapshotlake.llm.texts import (
    Texts,
    list_column,
    bounds_to_text_indices,
    concat_ranges,
    run_start_mask,
    chunk_by_size,
    struct_column,
    window_hashes,
)
from snapshotlake.sources.scratch import materialize

SPANS = "array<struct<start: bigint, stop: bigint>>"

# Each re-anchoring of skewed passages divides the number of n-grams per window by this factor.
_REFINEMENT = 16


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Base class that defines symbols and finds repeated ``width``-symbol windows in a block."""

    width: int
    block_symbols: int

    def __post_init__(self) -> None:
        if not 1 <= self.width <= self.block_symbols // 4:
            raise ValueError(
                "the window must hold at least 1 symbol and at most a quarter block"
            )

    @abstractmethod
    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' symbols as an integer array, and each text's bounds in that array."""

    @abstractmethod
    def excerpts(
        self, texts: Texts, rows: np.ndarray, spans: np.ndarray
    ) -> list[bytes]:
        """Return symbols ``spans[0, i]:spans[1, i]`` of text ``rows[i]``, in canonical form."""

    @abstractmethod
    def search(
        self, passages: pa.Array, copies: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return (passage, start, stop) rows that together cover exactly the repeated windows."""


def with_repeated_spans(
    documents: DataFrame, text: str, finder: RepeatFinder
) -> DataFrame:
    """Add ``spans``: the sorted, maximal symbol ranges covered by repeated windows."""
    texts = documents.select(
        content_hash(text).alias("key"),
        encode_utf8(text).alias("text"),
        lit(1).alias("copies"),
    )
    with work_tables(documents.sparkSession) as keep:
        spans = materialize(
            _merge_spans(_repeats(texts, finder, max(finder.width * 3 // 4, 1), keep))
        )
    keyed_df = documents.select(pack_row(), content_hash(text).alias("key"))
    # Nothing downstream needs this join's partitioning, so Spark can split a skewed key's rows.
    joined_df = keyed_df.join(spans, "key", "left")
    spans_or_empty = coalesce("spans", array().cast(SPANS)).alias("spans")
    return unpack_rows(joined_df.select("row", struct(spans_or_empty).alias("added")))


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of span lists into each span's row index and its start and stop offsets."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths())
    return rows, np.stack(
        [spans.flatten().field(name).to_numpy() for name in ("start", "stop")]
    )


def remove_byte_ranges(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the texts with the bytes ``data[starts[i]:stops[i]]`` removed from text ``rows[i]``."""
    cleaned_texts = list(texts)
    row_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for row in np.unique(rows):
        row_slice = slice(row_bounds[row], row_bounds[row + 1])
        retained_ranges = zip(
            [texts.bounds[row], *stops[row_slice]],
            [*starts[row_slice], texts.bounds[row + 1]],
        )
        cleaned_texts[row] = b"".join(
            texts.data[start:stop] for start, stop in retained_ranges
        )
    return pa.array(cleaned_texts, pa.binary())


def _repeats(
    texts: DataFrame, finder: RepeatFinder, choices: int, keep: Materializer
) -> DataFrame:
    """Find repeated spans (key, start, stop), which may overlap, in texts (key, text, copies)."""
    occurrences = keep(_extract_shared_passages(texts, finder, choices, keep))
    passages = occurrences.groupBy(col("passage").alias("key"), "anchor", "size").agg(
        first("text").alias("text"), F.sum("copies").alias("copies")
    )
    # Materialize so that this shuffle of the texts is freed before the anchor shuffle is written.
    passages = keep(passages)
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("size").alias("load"))
    skewed_anchors = anchor_sizes.where(col("load") > finder.block_symbols).select(
        "anchor"
    )
    # When choices is 1, an anchor is the hash of a whole window and so has a single passage.
    if choices == 1 or (skewed_anchors := keep(skewed_anchors)).isEmpty():
        spans = _search(passages, finder)
    else:
        skewed_passages = keep(passages.join(skewed_anchors, "anchor", "left_semi"))
        spans = _repeats(skewed_passages, finder, max(choices // _REFINEMENT, 1), keep)
        spans = spans.union(
            _search(passages.join(skewed_anchors, "anchor", "left_anti"), finder)
        )
    joined_df = occurrences.join(spans.withColumnRenamed("key", "passage"), "passage")
    return joined_df.selectExpr(
        "key", "offset + start AS start", "offset + stop AS stop"
    )


def _extract_shared_passages(
    texts: DataFrame, finder: RepeatFinder, choices: int, keep: Materializer
) -> DataFrame:
    """Extract from each distinct text the passages whose anchor occurs more than once."""
    schema = (
        "array<struct<anchor: bigint, start: bigint, stop: bigint, recurs: boolean>>"
    )
    anchored_spans = map_texts(
        partial(_find_anchor_passages, finder, choices), schema, "text"
    )
    with work_tables(texts.sparkSession) as materialize_temp:
        locations = materialize_temp(
            texts.select("key", "copies", inline(anchored_spans))
        )
        anchor_stats = locations.groupBy("anchor").agg(
            expr("sum(copies) > 1 OR some(recurs) AS shared")
        )
        shared_locations = keep(
            locations.join(
                materialize_temp(anchor_stats.where("shared")), "anchor", "left_semi"
            )
            .groupBy("key")
            .agg(collect_set(struct("start", "stop", "anchor")).alias("places"))
            .withColumn("places", sort_array("places"))
        )
    distinct_texts = texts.groupBy("key").agg(
        first("text").alias("text"), F.sum("copies").alias("copies")
    )
    excerpts = map_texts(
        partial(_slice_passages, finder), "array<binary>", "text", "places"
    )
    excerpts_df = distinct_texts.join(shared_locations, "key").withColumn(
        "text", excerpts
    )
    return excerpts_df.select(
        "key", "copies", inline(arrays_zip("places", "text"))
    ).select(
        "key",
        "copies",
        "text",
        "places.anchor",
        content_hash("text").alias("passage"),
        expr("places.start AS offset"),
        expr("places.stop - places.start AS size"),
    )


def _find_anchor_passages(finder: RepeatFinder, choices: int, texts: Texts) -> pa.Array:
    """List the passages of each text, selecting each window's anchor from ``choices`` n-grams."""
    symbols, bounds = finder.symbols(texts)
    ngram_hashes = window_hashes(symbols, finder.width - choices + 1).view(np.int64)
    anchors = _sliding_minimum(ngram_hashes, choices)

    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    last_starts = (
        bounds[np.searchsorted(bounds, run_bounds[:-1], "right")] - finder.width
    )
    n_windows = np.maximum(
        np.minimum(run_bounds[1:], last_starts + 1) - run_bounds[:-1], 0
    )

    # A periodic text has one anchor throughout, so split runs into at most ``choices`` windows each.
    n_passages = -(-n_windows // choices)
    starts = (
        np.repeat(run_bounds[:-1], n_passages) + concat_ranges(0, n_passages) * choices
    )
    ends = np.minimum(
        starts + choices, np.repeat(run_bounds[:-1] + n_windows, n_passages)
    )

    # Two windows in the same passage can be equal only if its anchor occurs twice in it.
    candidates = np.flatnonzero(_might_be_member(ngram_hashes, anchors[starts]))
    lo, hi = np.searchsorted(candidates, [starts, ends + choices - 1])
    passage_indices = np.repeat(np.arange(len(starts)), hi - lo)
    is_anchor = (
        ngram_hashes[candidates[concat_ranges(lo, hi - lo)]]
        == anchors[starts][passage_indices]
    )
    has_repeated_anchor = (
        np.bincount(passage_indices[is_anchor], minlength=len(starts)) > 1
    )

    passage_bounds = np.searchsorted(starts, bounds)
    start, stop = (
        np.stack([starts, ends + finder.width - 1])
        - bounds[bounds_to_text_indices(passage_bounds)]
    )
    locations = struct_column(
        anchor=anchors[starts], start=start, stop=stop, recurs=has_repeated_anchor
    )
    return list_column(passage_bounds, locations)


def _sliding_minimum(values: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum of the ``count`` values from each position, or of fewer near the end."""
    window_size = 1
    while window_size < count:
        step = min(window_size, count - window_size)
        minima = np.empty_like(values)
        np.minimum(values[:-step], values[step:], out=minima[:-step])
        minima[-step:] = values[-step:]
        values, window_size = minima, window_size + step
    return values


def _might_be_member(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes in ``members``, with false positives where the top bits match."""
    bitmap = np.zeros(2**16, bool)
    bitmap[members >> 48] = True
    return bitmap[(hashes >> 48) & 0xFFFF]


def _slice_passages(finder: RepeatFinder, texts: Texts, places: pa.Array) -> pa.Array:
    rows, spans = flatten_spans(places)
    excerpts = pa.array(finder.excerpts(texts, rows, spans), pa.binary())
    return list_column(np.searchsorted(rows, np.arange(len(texts) + 1)), excerpts)


def _search(passages: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Find the repeated span of each passage. All its windows overlap, so there is at most one."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches, finder.block_symbols):
            copies = block["copies"].to_numpy()
            anchors = block["anchor"].to_numpy()
            rows, starts, stops = finder.search(block["text"], copies, anchors).T
            min_starts = np.array(block["size"])
            max_stops = np.zeros(len(block), np.int64)
            np.minimum.at(min_starts, rows, starts)
            np.maximum.at(max_stops, rows, stops)
            spans = pa.record_batch(
                {"key": block["key"], "start": min_starts, "stop": max_stops}
            )
            yield spans.filter(min_starts < max_stops)

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_blocks, "key binary, start bigint, stop bigint")


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted passages into blocks of whole anchors, under ``2 * target_size`` symbols each."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        anchor_bounds = np.flatnonzero(
            np.append(run_start_mask(rows["anchor"].to_numpy()), True)
        )
        anchor_sizes = np.add.reduceat(rows["size"].to_numpy(), anchor_bounds[:-1])
        blocks = [
            rows[anchor_bounds[chunk.start] : anchor_bounds[chunk.stop]]
            for chunk in chunk_by_size(anchor_sizes, target_size)
        ]
        carryover = [blocks.pop()]
        yield from blocks
    yield from carryover


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping spans and collect them into a sorted array."""
    text_window = Window.partitionBy("key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("opens", col("start") > previous_max_stop)
    merged_spans = (
        flagged_spans.withColumn("run", count_if("opens").over(text_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
