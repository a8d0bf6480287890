"""Remove repeated word sequences from a corpus, using a compressed FM-index per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapshotlake.llm.fm_index import SEPARATOR, FMIndex
from snapshotlake.llm.passages import (
    RepeatFinder,
    flatten_spans,
    with_repeated_spans,
    remove_byte_ranges,
)
from snapshotlake.llm.tables import with_struct_fields
from snapshotlake.llm.tasks import map_texts
from snapshotlake.llm.texts import Texts, struct_column


def remove_repeated_words(
    documents: DataFrame,
    width: int = 35,
    text: str = "text",
    shard_words: int = 2**19 - 1,
) -> DataFrame:
    """Remove every sequence of ``width`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Adds ``spans`` (maximal
    removed ranges, as word indices), ``n_words`` (word count before removal) and ``remainder`` (the
    remaining text, with its whitespace preserved). All occurrences are removed, including those
    within one document. Null text is treated as empty, texts shorter than ``width`` words are left
    unchanged, and identical rows count as duplicates of each other.
    """
    spans_df = with_repeated_spans(
        documents, text, _FMIndexRepeatFinder(width, shard_words)
    )
    result_col = map_texts(
        _remove_spans, "struct<n_words: bigint, remainder: binary>", text, "spans"
    )
    return with_struct_fields(spans_df, result_col).withColumn(
        "remainder", col("remainder").cast("string")
    )


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    """Remove each span along with its trailing whitespace."""
    words = texts.words()
    rows, span_bounds = flatten_spans(spans)
    start_indices, stop_indices = span_bounds + words.bounds[rows]
    byte_stops = np.minimum(
        np.append(words.starts, len(texts.data))[stop_indices], texts.bounds[rows + 1]
    )
    remainders = remove_byte_ranges(
        texts, rows, words.starts[start_indices], byte_stops
    )
    return struct_column(n_words=np.diff(words.bounds), remainder=remainders)


@dataclass(frozen=True)
class _FMIndexRepeatFinder(RepeatFinder):
    """Finds word-level repeats by streaming each block (shard) of passages through its FM-index."""

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        return words.hashes(), words.bounds

    def excerpts(
        self, texts: Texts, rows: np.ndarray, spans: np.ndarray
    ) -> list[bytes]:
        words, raw = texts.words(), texts.data.tobytes()
        start_indices, stop_indices = spans + words.bounds[rows]
        byte_ranges = zip(
            words.starts[start_indices].tolist(),
            words.stops[stop_indices - 1].tolist(),
            strict=True,
        )
        return [b" ".join(raw[start:stop].split()) for start, stop in byte_ranges]

    def search(
        self, passages: pa.Array, copies: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        words = Texts.of(passages).words()
        word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
        stream = np.insert(word_ids, words.bounds[1:], SEPARATOR)
        bounds = words.bounds + np.arange(len(words.bounds))

        # A passage always matches itself, so one match is a repeat only if it has duplicates.
        min_matches = np.where(copies > 1, 1, 2)
        starts, stops = FMIndex(stream).long_matches(stream, self.width, min_matches)
        rows = np.searchsorted(bounds, starts, "right") - 1
        return np.column_stack([rows, starts - bounds[rows], stops - bounds[rows]])
