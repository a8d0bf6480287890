"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Pieces are range-sorted once by descending length and placed in rounds, longest first. Each round
also range-sorts the gaps (free space) left by earlier rounds, then distributes pieces and gaps
round-robin by rank across partitions called lanes. Pieces that need the same gap size therefore
never claim the same gap, and every lane has the same size distribution. One task packs each lane,
assigning each piece to the smallest gap it fits in, or else to a new sequence. The updated gaps
from all lanes are then merged for the next round.

With one lane this is exactly best-fit decreasing (see Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Each additional lane costs about one partially filled sequence.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snapshotlake.llm.tables import Materializer, unpack_rows, pack_row, work_tables
from snapshotlake.operators.ordering import POSITION, write_sorted
from snapshotlake.sources.scratch import materialize, scratch_path

# Each round packs the pieces longer than this fraction of the capacity. The last packs the rest.
_ROUND_FRACTIONS = (1 / 2, 1 / 4, 1 / 8, 0)

# Sentinel serial number that distinguishes gaps from placed pieces in a lane's output.
_GAP = -1
_PLACEMENT_SCHEMA = "serial bigint, sequence_id bigint, offset bigint"


def pack_best_fit(
    pieces: DataFrame, capacity: int = 2048, lane_rows: int = 50_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. A sequence's pieces are contiguous from 0.

    Each piece needs a ``length`` from 1 to ``capacity``; any other value, or null, raises an error.
    Pieces of equal length are ordered by row hash, and duplicate rows are placed separately. Each
    lane holds about ``lane_rows`` pieces and gaps, which bounds the memory used per task.
    """
    validated_length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    ).otherwise(raise_error(lit(f"a piece must have from 1 to {capacity} tokens")))
    df = pieces.select(
        pack_row(), validated_length.alias("size"), xxhash64("*").alias("tie")
    )
    with work_tables(pieces.sparkSession) as keep:
        # Materialize the serial numbers so they stay stable. The rounds use only these and sizes.
        df = materialize(df.withColumn("serial", monotonically_increasing_id()))
        ranked_pieces = _rank_by_size(df.drop("row"), "tie", "serial").select(
            "rank", "size", "serial"
        )
        placements = materialize(
            _compute_placements(ranked_pieces, capacity, lane_rows, keep)
        )
    added_columns = struct("sequence_id", "offset").alias("added")
    return unpack_rows(df.join(placements, "serial").select("row", added_columns))


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, lane_rows: int, keep: Materializer
) -> DataFrame:
    """Run all packing rounds. Each round skips the gaps that are too small for all its pieces."""
    gaps = pieces.sparkSession.range(0).selectExpr("id AS sequence_id", "id AS size")
    size_bounds = sorted(
        {capacity, *(int(capacity * fraction) for fraction in _ROUND_FRACTIONS)},
        reverse=True,
    )
    placements = []
    for upper_bound, lower_bound in pairwise(size_bounds):
        is_large_enough = col("size") > lower_bound
        round_pieces = pieces.where(is_large_enough & (col("size") <= upper_bound))
        round_result = keep(
            _run_packing_round(
                round_pieces, gaps.where(is_large_enough), capacity, lane_rows
            )
        )
        placements.append(round_result.where(col("serial") != _GAP))
        remaining_gaps = round_result.where(col("serial") == _GAP)
        gaps = gaps.where(~is_large_enough).union(
            remaining_gaps.select("sequence_id", capacity - col("offset"))
        )
    return reduce(DataFrame.union, placements)


def _rank_by_size(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Range-sort rows by descending ``size`` and add their ``rank``."""
    sorted_df = write_sorted(
        df, [desc("size"), *tiebreakers], scratch_path(df.sparkSession)
    )
    return sorted_df.withColumnRenamed(POSITION, "rank")


def _run_packing_round(
    pieces: DataFrame, gaps: DataFrame, capacity: int, lane_rows: int
) -> DataFrame:
    """Distribute ranked pieces and gaps round-robin across lanes, then pack each lane."""
    entries = pieces.withColumn("sequence_id", col("rank"))
    if not gaps.isEmpty():
        ranked_gaps = _rank_by_size(gaps, "sequence_id")
        entries = entries.union(
            ranked_gaps.select("rank", "size", lit(_GAP), "sequence_id")
        )
    n_lanes = max(math.ceil(entries.count() / lane_rows), 1)
    by_lane = entries.withColumn("lane", col("rank") % n_lanes).groupBy("lane")
    return by_lane.applyInArrow(
        lambda lane: _pack_lane(lane, capacity), _PLACEMENT_SCHEMA
    )


def _pack_lane(lane: pa.Table, capacity: int) -> pa.Table:
    """Place each piece, in rank order, in the best-fit gap or a new sequence with its rank as id."""
    lane = lane.sort_by("rank")
    entries = np.column_stack(
        [lane[name].to_numpy() for name in ("serial", "size", "sequence_id")]
    )
    is_gap = entries[:, 0] == _GAP
    sequences_by_gap_size: dict[int, list[int]] = defaultdict(list)
    for _, size, sequence_id in entries[is_gap].tolist():
        sequences_by_gap_size[size].append(sequence_id)
    gap_sizes = sorted(sequences_by_gap_size)
    results = []

    for serial, length, sequence_id in entries[~is_gap].tolist():
        free_space = capacity
        best_fit_index = bisect_left(gap_sizes, length)
        if best_fit_index < len(gap_sizes):
            free_space = gap_sizes[best_fit_index]
            sequence_id = sequences_by_gap_size[free_space].pop()
            if not sequences_by_gap_size[free_space]:
                del gap_sizes[best_fit_index]
        results.append((serial, sequence_id, capacity - free_space))
        if remaining := free_space - length:
            if not sequences_by_gap_size[remaining]:
                insort(gap_sizes, remaining)
            sequences_by_gap_size[remaining].append(sequence_id)

    results += [
        (_GAP, sequence_id, capacity - size)
        for size in gap_sizes
        for sequence_id in sequences_by_gap_size[size]
    ]
    return pa.table(
        list(np.array(results, np.int64).T), names=["serial", "sequence_id", "offset"]
    )
