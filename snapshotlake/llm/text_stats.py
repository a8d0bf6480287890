"""Statistics for detecting short, symbol-heavy and repetitive texts."""

import numpy as np

from snapshotlake.llm.texts import (
    Texts,
    Words,
    count_by_text,
    mix64,
    bounds_to_text_indices,
    sum_by_text,
    full_window_mask,
    window_hashes,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 5


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text.

    In order, they count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by a 5-gram that occurs more than once in the text.
    """
    words = texts.words()
    word_bytes = sum_by_text(words.stops - words.starts, words.bounds)
    counts = (
        np.diff(words.bounds),
        word_bytes - count_by_text(texts.data & 0xC0 == 0x80, texts.bounds),
        np.fromiter(
            (len(text) - len(text.translate(None, _SYMBOLS)) for text in texts),
            np.int64,
        ),
        np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        _count_repeated_words(words),
    )
    return dict(zip(STATISTICS, counts, strict=True))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(full_window_mask(words.bounds, _REPEAT_NGRAM_SIZE))
    salts = mix64(np.arange(len(words.bounds), dtype=np.uint64))[
        bounds_to_text_indices(words.bounds)
    ]
    keys = (window_hashes(words.hashes(), _REPEAT_NGRAM_SIZE) + salts)[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    covered = np.zeros(len(words.starts), bool)
    covered[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return count_by_text(covered, words.bounds)
