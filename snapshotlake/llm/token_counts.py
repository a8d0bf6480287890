"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a text, and the Viterbi recurrence tracks
only the best score and its piece count, so there is no lattice and no backtracking. Scoring matches
the ``tokenizers`` library's unigram model: scores are summed in double precision, ties go to the
longer final piece, and an out-of-vocabulary character scores 10 below the lowest-scoring piece.
"""

import math
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from snapshotlake.llm.tasks import WorkerSingleton, map_texts
from snapshotlake.llm.texts import Texts, Words, sum_by_text
from snapshotlake.llm.word_cache import LOOKUP_BYTES, WordCache

_UNKNOWN_PENALTY = 10.0


def with_token_counts(
    documents: DataFrame, model: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the text's best SentencePiece segmentation.

    The model file provides the normalization, pieces and scores, which are treated as unigram
    scores regardless of the training algorithm. Unknown characters count as one token per byte if
    the model has byte pieces, otherwise one per run. A null or empty text has 0 tokens. No shuffle
    is needed, and only the driver reads the file.
    """
    counter = WorkerSingleton(
        documents.sparkSession, PieceCounter.from_model, Path(model).read_bytes()
    )

    def count_tokens(texts: Texts) -> pa.Array:
        return pa.array(counter.get().count(texts))

    counts = map_texts(count_tokens, "bigint", text_col, chunk_bytes=LOOKUP_BYTES)
    return documents.withColumn("n_tokens", counts)


class PieceCounter:
    """Counts the pieces in each text's highest-scoring segmentation under a unigram vocabulary."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._cuts = _find_safe_split_pairs(scores)
        self._cache = WordCache(
            lambda segments: pa.array(map(self._viterbi, segments), pa.int32())
        )

    @classmethod
    def from_model(cls, model_proto: bytes) -> "PieceCounter":
        """Load the vocabulary and normalization from a serialized SentencePiece model."""
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), model.normalize)

    def count(self, texts: Texts) -> np.ndarray:
        """Count each text's pieces by summing over segments whose boundaries no piece can cross."""
        normalized = (self._normalize(text.decode(errors="replace")) for text in texts)
        texts = Texts.of(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            (texts.data[:-1].astype(np.uint16) << 8) | texts.data[1:]
        )
        is_boundary[texts.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        segments = Words(
            texts.data, bounds[:-1], bounds[1:], np.searchsorted(bounds, texts.bounds)
        )
        return sum_by_text(self._cache.lookup(segments).to_numpy(), segments.bounds)

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so ties keep the longer piece.
        matches = self._automaton.iter(text)
        if unknown_chars := set(text) - self._characters:
            unknown = [
                (i, (1, None)) for i, char in enumerate(text) if char in unknown_chars
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        best = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last, (length, score) in matches:
            end = last + 1
            if score is not None:
                if (total := best[end - length] + score) > best[end]:
                    best[end], counts[end] = total, counts[end - length] + 1
            elif (total := best[last] + self._unknown_score) > best[end]:
                is_run_start = last not in unknown_ends
                num_tokens = (
                    len(text[last].encode())
                    if self._byte_fallback
                    else int(is_run_start)
                )
                best[end], counts[end] = total, counts[last] + num_tokens
                unknown_ends.add(end)
        return counts[-1]


def _find_safe_split_pairs(scores: Mapping[str, float]) -> np.ndarray:
    """Return a mask of the byte pairs that are split by a token boundary in every segmentation.

    A pair qualifies if no piece contains it and one of its bytes is a piece by itself, so the
    boundary cannot fall inside a character or a run of unknown characters.
    """
    can_split = np.zeros((256, 256), bool)
    ascii_codes = [
        ord(piece) for piece in scores if len(piece) == 1 and piece.isascii()
    ]
    can_split[ascii_codes, :] = can_split[:, ascii_codes] = True
    for piece in map(str.encode, scores):
        can_split[list(piece[:-1]), list(piece[1:])] = False
    return can_split
