"""Helpers for applying NumPy code to Spark columns inside tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex

from snapshotlake.llm.texts import Texts, chunk_by_size

# Process Arrow batches in chunks of about this many text bytes to keep temporary arrays small.
CHUNK_BYTES = 2**18


def encode_utf8(text_col: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(column.cast("binary"), lit(b""))


def content_hash(text_col: str | Column) -> Column:
    """Return a deterministic 128-bit hash of the text for use as a join key."""
    return unhex(substring(sha2(encode_utf8(text_col), 256), 1, 32))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str | Column,
    *extra_cols: str | Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``Texts`` and matching rows of ``extra_cols``."""

    def apply(*columns: pa.Array) -> pa.Array:
        configure_allocators()
        texts = Texts.of(columns[0])
        chunks = chunk_by_size(np.diff(texts.bounds), chunk_bytes)
        return pa.concat_arrays(
            [
                func(texts[rows], *(column[rows] for column in columns[1:]))
                for rows in chunks
            ]
        )

    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(
        encode_utf8(text_col), *extra_cols
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Yield the texts in the first column of each batch, in chunks of about ``size`` bytes."""
    configure_allocators()
    for batch in batches:
        yield from Texts.of(batch.column(0)).chunks(size)


class WorkerSingleton:
    """An object that each Python worker builds once, from broadcast arguments of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use and reusing it across tasks."""
        state = self._shared.value
        if "built" not in state:
            # Instances from earlier jobs on this worker may still be awaiting garbage collection.
            gc.collect()
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def configure_allocators() -> None:
    """Make glibc retain memory for the next batch to reuse, and release unused Arrow memory.

    Freeing one large block raises glibc's mmap threshold, so it retains smaller ones. Otherwise
    every chunk's temporary arrays need new memory mappings, which can triple a task's runtime.
    """
    np.empty(24 * 2**20, np.uint8)
    pa.default_memory_pool().release_unused()
