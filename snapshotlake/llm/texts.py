"""A batch of texts as flat NumPy arrays, for the work that tasks do on Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Texts:
    """Texts laid end to end: text ``i`` is the UTF-8 bytes ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """View an Arrow column of strings or bytes that holds no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        return (raw[start:stop] for start, stop in pairwise(self.bounds.tolist()))

    def __getitem__(self, rows: slice) -> "Texts":
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def chunks(self, size: int) -> Iterator["Texts"]:
        """Runs of whole texts, of about ``size`` bytes each."""
        return (self[rows] for rows in chunk_by_size(np.diff(self.bounds), size))

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        capitals = (self.data - ord("A") < 26).view(np.uint8)
        return Texts(self.data + capitals * 32, self.bounds)

    def words(self, inside: np.ndarray | None = None) -> "Words":
        """Find the runs of bytes marked in ``inside``: by default, all but ASCII white space."""
        if inside is None:
            inside = ~is_space(self.data)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        stops = np.flatnonzero(inside & ~joined[1:]) + 1
        return Words(self.data, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:stops[j]]``; text ``i`` has words ``bounds[i]`` onwards."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """The words of all texts as one binary column."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return binary_column(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        eights = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(eights[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        hashes += lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            more = eights[self.starts[longer] + done] & _LOW_BYTE_MASKS.take(
                left, mode="clip"
            )
            hashes[longer] = mix64(mix64(hashes[longer]) ^ more)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh64_intdigest(
                self.data[self.starts[word] : self.stops[word]]
            )
        return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or one of the control characters from tab to carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte and at the end, padded with 0."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of the ``width`` values from each position, padded with 0 at the end."""
    size = len(values)
    sums = np.zeros(size + width, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, size), out=sums[1 : size + 1])
    sums[size + 1 :] = sums[size]
    hashes = sums[width:] - sums[:size]
    hashes *= _powers(pow(_HASH_BASE, -1, 2**64), size)
    return hashes


def full_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Mark the positions from which ``width`` items lie within one text."""
    sizes = np.diff(bounds)
    fitting = np.maximum(sizes - width + 1, 0)
    counts = np.column_stack([fitting, sizes - fitting]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), counts)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_text_indices(bounds: np.ndarray) -> np.ndarray:
    """The text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up the items of each text; a text without items gets 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def count_by_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the marked items of each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Mark the first of each run of equal values."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def chunk_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut items into runs that exceed ``budget`` by less than their last item."""
    cuts = np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // budget)) + 1
    return [slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)])]


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive bounds, without a copy."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_column(bounds: np.ndarray, items: np.ndarray | pa.Array) -> pa.Array:
    """The items of each text as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct column with the given fields, in order."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
