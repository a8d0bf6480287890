"""Tokenize documents with a ``tokenizers`` file and split them into pieces that fit a sequence."""

import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from snapshotlake.llm.tasks import WorkerSingleton, map_texts
from snapshotlake.llm.texts import (
    Texts,
    binary_column,
    sizes_to_bounds,
    list_column,
    concat_ranges,
    struct_column,
)
from snapshotlake.llm.word_cache import LOOKUP_BYTES, WordCache

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_WHITESPACE_PROBE = " One two\tof the\n\n3 4\r\n's\v. .\f "
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORD_BATCH_SIZE = 512
_MARKER = "^"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str | Path, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize (doc_id, text) rows and return one row per piece of at most ``max_length`` tokens.

    Each document is encoded without special tokens and terminated with ``eos_id``, so a null or
    empty text yields a single one-token piece. Only documents longer than ``max_length`` are split.
    Each row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``ids`` as little-endian uint32. Only the driver reads the tokenizer file.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, _Encoder, Path(tokenizer).read_text("utf-8")
    )

    def encode_and_split(texts: Texts) -> pa.Array:
        ids, bounds = encoder.get().encode(texts)
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        counts = -(-np.diff(bounds) // max_length)
        piece_indices = concat_ranges(0, counts)
        offsets = np.append(
            np.repeat(bounds[:-1], counts) + piece_indices * max_length, len(ids)
        )
        pieces = struct_column(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * max_length,
            length=np.diff(offsets),
            ids=binary_column(ids.view(np.uint8), offsets * ids.itemsize).cast(
                pa.binary()
            ),
        )
        return list_column(sizes_to_bounds(counts), pieces)

    pieces = map_texts(
        encode_and_split, _PIECES_SCHEMA, "text", chunk_bytes=LOOKUP_BYTES
    )
    return documents.select("doc_id", inline(pieces))


class _Encoder:
    """Encodes and caches distinct words if the tokenizer drops whitespace, else whole texts."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids = self._ids(_MARKER)
        per_word_ids = chain.from_iterable(map(self._ids, _WHITESPACE_PROBE.split()))
        drops_whitespace = list(per_word_ids) == self._ids(_WHITESPACE_PROBE)
        self._cache = WordCache(self._encode_words) if drops_whitespace else None

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        if self._cache:
            words = texts.words()
            lists = self._cache.lookup(words)
            bounds = words.bounds
        else:
            ids = (self._ids(text.decode(errors="replace")) for text in texts)
            lists = pa.array(ids, _ID_LIST_TYPE)
            bounds = slice(None)
        return (
            lists.flatten().to_numpy(),
            sizes_to_bounds(lists.value_lengths().to_numpy())[bounds],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        batches = map(self._encode_together, batched(words, _WORD_BATCH_SIZE))
        return pa.chunked_array(batches, _ID_LIST_TYPE).combine_chunks()

    def _encode_together(self, words: Sequence[str]) -> pa.Array:
        """Encode words as one marker-delimited text, or individually if markers are ambiguous."""
        ids = np.array(self._ids(f" {_MARKER} ".join([*words, ""])), np.uint32)
        markers = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(markers) != len(words):
            return pa.array(map(self._ids, words), _ID_LIST_TYPE)
        return list_column(
            np.append(0, markers - np.arange(len(words))), np.delete(ids, markers)
        )
