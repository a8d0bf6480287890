"""Distributed bigram counting and exchange clustering (Uszkoreit and Brants, 2008).

Each row packs a few units with all their neighbors, so a task can evaluate their moves using only
the class bigram counts and the current class assignments.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from snapshotlake.llm.tasks import configure_allocators
from snapshotlake.llm.texts import (
    Texts,
    binary_column,
    sizes_to_bounds,
    concat_ranges,
    run_start_mask,
    chunk_by_size,
)
from snapshotlake.llm.word_classes import find_best_classes, log_likelihood
from snapshotlake.sources.scratch import materialized

_FIELDS = {
    "units": np.uint32,
    "sizes": np.uint32,
    "neighbors": np.uint32,
    "counts": np.uint8,
}
_PACKED = ", ".join(f"{name} binary" for name in _FIELDS)
_MAX_COUNT = 0xFF
_BLOCK_TOKENS = 2**20
_MIN_BLOCKS = 509
_ROW_NEIGHBORS = 2**13
_NEIGHBORS_AT_ONCE = 2**16
_MERGED_AT_ONCE = 2**21

BigramReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def count_contexts(
    rows: DataFrame, read_bigrams: BigramReader, tokens: int
) -> DataFrame:
    """Count the unit bigrams from ``read_bigrams``. ``tokens`` is their approximate total."""
    blocks = max(tokens // _BLOCK_TOKENS, _MIN_BLOCKS)

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_partial_counts(batches, blocks)

    partial_counts_df = rows.mapInArrow(
        lambda batches: _partition_bigram_counts(read_bigrams(batches), blocks),
        f"{_PACKED}, block int",
    )
    return partial_counts_df.groupBy("block").applyInArrow(merge_block, _PACKED)


def class_table(contexts: DataFrame, assigned: np.ndarray, classes: int) -> np.ndarray:
    """Return the class bigram count matrix for the ``assigned`` unit classes."""
    return _aggregate_cells(contexts, _bigram_cells, assigned, classes)


def exchange_classes_distributed(
    contexts: DataFrame, assigned: np.ndarray, table: np.ndarray, passes: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the classes of all units except 0, and return them with their ``class_table``.

    Each pass finds every unit's best class with the others held fixed. Individually good moves can
    lower the likelihood when combined, so the set of moves is halved until the likelihood improves
    and the rest are deferred to the next pass. Only bigrams of moved units can change the table, so
    only those are recounted.
    """
    for _ in range(passes):
        shared = contexts.sparkSession.sparkContext.broadcast(assigned)
        candidates_df = contexts.mapInArrow(
            partial(_find_move_candidates, shared, table), f"{_PACKED}, targets binary"
        )
        with materialized(candidates_df) as moves_df:
            shared.unpersist()
            units, targets = _collect_moves(moves_df)
            while len(units):
                proposed = assigned.copy()
                proposed[units] = targets
                delta = _aggregate_cells(
                    moves_df, _cell_deltas, (assigned, proposed), len(table)
                )
                if log_likelihood(table + delta) > log_likelihood(table):
                    assigned, table = proposed, table + delta
                    break
                units, targets = units[1::2], targets[1::2]
        if not len(units):
            break
    return assigned, table


@dataclass(frozen=True)
class _Contexts:
    """Adjacency lists: ``units[i]`` has the next ``sizes[i]`` of ``neighbors`` and ``counts``.

    A neighbor is encoded as twice its unit ID, plus 1 if it is a predecessor. Counts are stored in
    one byte, so larger counts are split across several entries.
    """

    units: np.ndarray
    sizes: np.ndarray
    neighbors: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "_Contexts":
        """Build contexts from distinct, sorted ``keys`` encoded as ``unit << 32 | neighbor``."""
        overflow_indices = np.flatnonzero(counts > _MAX_COUNT)
        byte_counts = counts.astype(np.uint8)
        num_extra, byte_counts[overflow_indices] = np.divmod(
            counts[overflow_indices], _MAX_COUNT
        )
        extra_indices = np.repeat(overflow_indices, num_extra)
        keys = np.insert(keys, extra_indices, keys[extra_indices])
        byte_counts = np.insert(byte_counts, extra_indices, _MAX_COUNT)
        unit_starts = np.flatnonzero(run_start_mask(keys >> 32))
        sizes = np.diff(unit_starts, append=len(keys))
        return cls(keys[unit_starts] >> 32, sizes, keys.astype(np.uint32), byte_counts)

    def take(self, indices: np.ndarray) -> "_Contexts":
        """Return the contexts of the units at ``indices``."""
        sizes = self.sizes[indices]
        entries = concat_ranges(sizes_to_bounds(self.sizes)[indices], sizes)
        return _Contexts(
            self.units[indices], sizes, self.neighbors[entries], self.counts[entries]
        )

    def packed(
        self, row_starts: Iterable[int] | None = None, **per_unit: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize to rows split at the unit indices ``row_starts``, or evenly by default."""
        if row_starts is None:
            row_starts = [
                chunk.start for chunk in chunk_by_size(self.sizes, _ROW_NEIGHBORS)
            ]
        unit_bounds = np.append(row_starts, len(self.units))
        entry_bounds = sizes_to_bounds(self.sizes)[unit_bounds]
        fields = {
            name: np.asarray(getattr(self, name), dtype)
            for name, dtype in _FIELDS.items()
        }
        columns = {}
        for name, values in (fields | per_unit).items():
            bounds = entry_bounds if name in ("neighbors", "counts") else unit_bounds
            columns[name] = binary_column(values, bounds * values.itemsize).cast(
                pa.binary()
            )
        return pa.record_batch(columns)


def _unpack_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Contexts]:
    """Deserialize packed rows into chunks of about ``_NEIGHBORS_AT_ONCE`` neighbors."""
    configure_allocators()
    for batch in filter(len, batches):
        columns = {name: Texts.of(batch[name]) for name in _FIELDS}
        for rows in chunk_by_size(
            np.diff(columns["counts"].bounds), _NEIGHBORS_AT_ONCE
        ):
            *uint32_fields, counts = (
                columns[name][rows].data.view(_FIELDS[name]) for name in _FIELDS
            )
            yield _Contexts(
                *(values.astype(np.int64) for values in uint32_fields), counts
            )


def _partition_bigram_counts(
    bigrams: Iterator[tuple[np.ndarray, np.ndarray]], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count each batch of bigrams under both their units, and partition the units into blocks."""
    configure_allocators()
    for first, second in bigrams:
        keys = np.concatenate(
            [first << 32 | second << 1, second << 32 | first << 1 | 1]
        )
        part = _Contexts.of(*np.unique(keys, return_counts=True))
        part = part.take(np.argsort(part.units % blocks, kind="stable"))
        block_ids = (part.units % blocks).astype(np.int32)
        block_starts = np.flatnonzero(run_start_mask(block_ids))
        yield part.packed(block_starts).append_column(
            "block", pa.array(block_ids[block_starts])
        )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> pa.RecordBatch:
    """Merge one block's partial counts, compacting when pending entries outnumber merged ones."""
    buffer = []
    buffer_size = 0
    limit = _MERGED_AT_ONCE
    for part in _unpack_contexts(batches):
        block = part.units[0] % blocks
        if buffer_size > limit:
            buffer = [_pack_entries(_sum_contexts(buffer, block, blocks), blocks)]
            buffer_size = len(buffer[0])
            limit = max(limit, 2 * buffer_size)
        buffer.append(_pack_entries(part, blocks))
        buffer_size += len(part.counts)
    return _sum_contexts(buffer, block, blocks).packed()


def _pack_entries(part: _Contexts, blocks: int) -> np.ndarray:
    """Pack each block-local unit index, neighbor and count into one integer for fast sorting."""
    unit_bits = np.repeat(part.units // blocks << 32, part.sizes)
    return (unit_bits | part.neighbors) << 8 | part.counts


def _sum_contexts(parts: list[np.ndarray], block: int, blocks: int) -> _Contexts:
    entries = np.concatenate(parts)
    entries.sort()
    run_ends = np.flatnonzero(np.append(run_start_mask(entries >> 8)[1:], True))
    counts = np.diff(np.cumsum(entries & _MAX_COUNT)[run_ends], prepend=0)
    merged = _Contexts.of(entries[run_ends] >> 8, counts)
    return _Contexts(
        merged.units * blocks + block, merged.sizes, merged.neighbors, merged.counts
    )


def _aggregate_cells(
    contexts: DataFrame, cell_fn: Callable, broadcast_value: object, classes: int
) -> np.ndarray:
    """Sum the cell counts that ``cell_fn`` computes with ``broadcast_value`` into a square matrix."""
    shared = contexts.sparkSession.sparkContext.broadcast(broadcast_value)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(classes**2, np.int64)
        for part in _unpack_contexts(batches):
            np.add.at(sums, *cell_fn(shared.value, classes, part))
        nonzero_cells = np.flatnonzero(sums != 0)
        yield pa.record_batch(
            {"cell": nonzero_cells.astype(np.int32), "count": sums[nonzero_cells]}
        )

    partial_sums_df = contexts.select(*_FIELDS).mapInArrow(
        sum_partition, "cell int, count bigint"
    )
    cells, counts = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("cell").sum("count").toArrow()
    )
    shared.unpersist()
    return (
        np.bincount(cells, counts, classes**2)
        .astype(np.float64)
        .reshape(classes, classes)
    )


def _bigram_cells(
    assigned: np.ndarray, classes: int, part: _Contexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's cell index and count, counting it only under its first unit."""
    cells = np.repeat(assigned[part.units].astype(np.int64) * classes, part.sizes)
    cells += assigned[part.neighbors >> 1]
    return cells, part.counts * (~part.neighbors & 1)


def _cell_deltas(
    assignments: tuple[np.ndarray, np.ndarray], classes: int, part: _Contexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the old and new cells of moved units' bigrams, with their signed count deltas."""
    old, new = assignments
    units = np.repeat(part.units, part.sizes)
    neighbor_units = part.neighbors >> 1
    is_predecessor = part.neighbors & 1
    # If both units moved, count the bigram only under the first to avoid double counting.
    should_count = (old[units] != new[units]) & (
        (is_predecessor == 0) | (old[neighbor_units] == new[neighbor_units])
    )
    first = np.where(is_predecessor, neighbor_units, units)
    second = np.where(is_predecessor, units, neighbor_units)
    cells = [
        assigned[first].astype(np.int64) * classes + assigned[second]
        for assigned in assignments
    ]
    counts = part.counts.astype(np.int64) * should_count
    return np.concatenate(cells), np.concatenate([-counts, counts])


def _find_move_candidates(
    shared: Broadcast, table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts of units that have a better class, with that class in ``targets``."""
    assigned, classes = shared.value, len(table)
    for part in _unpack_contexts(batches):
        num_units = len(part.units)
        current_classes = assigned[part.units]
        rows = np.repeat(np.arange(num_units), part.sizes)
        neighbor_units = part.neighbors >> 1
        loop_indices = np.flatnonzero(
            neighbor_units == np.repeat(part.units, part.sizes)
        )
        self_loops = (
            np.bincount(rows[loop_indices], part.counts[loop_indices], num_units) / 2
        )
        cells = ((part.neighbors & 1) * num_units + rows) * classes + assigned.take(
            neighbor_units
        )
        neighbor_counts = np.bincount(
            cells, part.counts, 2 * num_units * classes
        ).reshape(2, num_units, classes)
        neighbor_counts[:, np.arange(num_units), current_classes] -= self_loops
        best_classes = find_best_classes(
            table, current_classes, *neighbor_counts, self_loops
        )
        if len(
            move_indices := np.flatnonzero(
                (best_classes != current_classes) & (part.units > 0)
            )
        ):
            yield part.take(move_indices).packed(
                targets=best_classes[move_indices].astype(np.uint32)
            )


def _collect_moves(moves_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the units to move and their target classes, sorted by unit."""
    columns = moves_df.select("units", "targets").toArrow()
    units, targets = (
        np.frombuffer(b"".join(column.to_pylist()), np.uint32) for column in columns
    )
    order = np.argsort(units)
    return units[order], targets[order]
