"""Exchange clustering of words into classes (Kneser and Ney, 1993; Martin et al., 1998)."""

from functools import lru_cache

import numpy as np

# Gains below this threshold are treated as rounding errors.
_MIN_GAIN = 1e-6

# Most words add only small counts to a cell, so those deltas are precomputed once per table.
_SMALL_COUNTS = 64


def exchange_classes(bigrams: np.ndarray, classes: int, passes: int = 8) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix. Class 0 is reserved for row 0.

    Each word in turn is reassigned to the class that maximizes the likelihood of a class bigram
    model. Stops when a pass changes no assignments, or after ``passes`` passes.
    """
    frequencies = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-frequencies[1:], kind="stable")
    assigned = np.zeros(len(bigrams), np.int64)
    assigned[by_frequency] = 1 + np.arange(len(by_frequency)) % (classes - 1)
    table = count_class_bigrams(bigrams, assigned, classes)
    sizes = table.sum(axis=0)

    for _ in range(passes):
        previous = assigned.copy()
        for word in by_frequency[frequencies[by_frequency] > 0]:
            current_class = assigned[word]
            self_loops = bigrams[word, word]
            frequency = frequencies[word]
            next_counts = np.bincount(assigned, bigrams[word], classes)
            prev_counts = np.bincount(assigned, bigrams[:, word], classes)
            next_counts[current_class] -= self_loops
            prev_counts[current_class] -= self_loops
            _add(table, current_class, -next_counts, -prev_counts, -self_loops)
            sizes[current_class] -= frequency

            gains = _table_gains(table, next_counts, prev_counts, self_loops)
            gains -= 2 * (_n_log_n(sizes + frequency) - _n_log_n(sizes))
            assigned[word] = best_class = 1 + gains[1:].argmax()
            _add(table, best_class, next_counts, prev_counts, self_loops)
            sizes[best_class] += frequency
        if np.array_equal(previous, assigned):
            break
    return assigned


def count_class_bigrams(
    bigrams: np.ndarray, assigned: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a class bigram count matrix."""
    membership = np.eye(classes)[assigned]
    return membership.T @ bigrams @ membership


def log_likelihood(table: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log likelihood."""
    return _n_log_n(table).sum() - 2 * _n_log_n(table.sum(axis=0)).sum()


def find_best_classes(
    table: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each word's maximum-likelihood nonzero class, holding all other words fixed.

    ``next_counts`` and ``prev_counts`` count each word's successors and predecessors by class,
    excluding the ``self_loops`` where it follows itself. ``table`` already includes each word's
    counts under its current class.
    """
    words = np.arange(len(current_classes))
    gains = _row_gains(table, current_classes, next_counts, prev_counts) + _row_gains(
        table.T, current_classes, prev_counts, next_counts
    )
    gains += _diagonal_gains(
        table.diagonal(),
        current_classes,
        next_counts + prev_counts + self_loops[:, None],
    )
    gains -= 2 * _size_gains(
        table.sum(axis=0), current_classes, prev_counts.sum(axis=1) + self_loops
    )
    gains[words, current_classes] += _MIN_GAIN
    return 1 + gains[:, 1:].argmax(axis=1)


def _row_gains(
    table: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
) -> np.ndarray:
    """Return the off-diagonal n log n gain in each class's row if a word moves to that class."""
    words = np.arange(len(current_classes))
    classes = len(table)
    nonzero_mask = next_counts > 0
    nonzero_mask[words, current_classes] = False
    cells = np.flatnonzero(nonzero_mask)
    word = cells // classes
    counts = next_counts.take(cells)
    column = cells - word * classes
    is_small = counts < _SMALL_COUNTS
    delta_indices = counts[is_small].astype(np.int64) * classes + column[is_small]
    cached_deltas = _small_count_deltas(table.astype(np.float64).tobytes(), classes)
    gains = _sum_selected_rows(
        cached_deltas,
        delta_indices,
        np.bincount(word[is_small], minlength=len(current_classes)),
    )

    large_indices = np.flatnonzero(~is_small)
    deltas = _n_log_n(table.T[column[large_indices]] + counts[large_indices, None])
    deltas -= _n_log_n(table.T)[column[large_indices]]
    deltas[np.arange(len(large_indices)), column[large_indices]] = 0
    frequent_words, group_starts = np.unique(word[large_indices], return_index=True)
    gains[frequent_words] += np.add.reduceat(deltas, group_starts)

    intra_class = np.flatnonzero(next_counts[words, current_classes])
    gains[intra_class] += _n_log_n_delta(
        table.T[current_classes[intra_class]] - prev_counts[intra_class],
        next_counts[intra_class, current_classes[intra_class], None],
    )
    gains[words, current_classes] = np.bincount(
        word,
        -_n_log_n_delta(table[current_classes[word], column], -counts),
        len(current_classes),
    )
    return gains


@lru_cache(maxsize=2)
def _small_count_deltas(cells: bytes, classes: int) -> np.ndarray:
    """Precompute each column's off-diagonal deltas, indexed by ``count * classes + column``."""
    columns = np.frombuffer(cells).reshape(classes, classes).T
    deltas = _n_log_n_delta(columns, np.arange(_SMALL_COUNTS)[:, None, None]) * (
        1 - np.eye(classes)
    )
    return np.ascontiguousarray(deltas).reshape(-1, classes)


def _sum_selected_rows(
    rows: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the selected rows per word, where word ``i`` uses the next ``sizes[i]`` of ``indices``.

    Adding every word's first row at once, then every second row, is far faster than ``reduceat``.
    """
    order = np.argsort(-sizes)
    starts = (np.cumsum(sizes) - sizes)[order]
    sums = np.zeros((len(sizes), rows.shape[1]))
    for step, num_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        sums[:num_active] += rows.take(indices[starts[:num_active] + step], axis=0)
    return sums.take(np.argsort(order), axis=0)


def _diagonal_gains(
    diagonal: np.ndarray, current_classes: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Return the n log n gain per diagonal cell. A word's current class already counts it."""
    words = np.arange(len(current_classes))
    cells = np.flatnonzero(increments > 0)
    column = cells % len(diagonal)
    gains = np.zeros(increments.shape)
    gains.put(
        cells,
        _n_log_n(diagonal[column] + increments.take(cells))
        - _n_log_n(diagonal)[column],
    )
    gains[words, current_classes] = -_n_log_n_delta(
        diagonal[current_classes], -increments[words, current_classes]
    )
    return gains


def _size_gains(
    sizes: np.ndarray, current_classes: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return the n log n gain in each class's size. A word's current class already counts it."""
    unique_frequencies, inverse = np.unique(frequencies, return_inverse=True)
    gains = _n_log_n_delta(sizes, unique_frequencies[:, None]).take(inverse, axis=0)
    gains[np.arange(len(current_classes)), current_classes] = -_n_log_n_delta(
        sizes[current_classes], -frequencies
    )
    return gains


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _add(
    table: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> None:
    table[class_id] += next_counts
    table[:, class_id] += prev_counts
    table[class_id, class_id] += self_loops


def _table_gains(
    table: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the gain in the table's n log n sum from adding a word to each class."""
    baseline = _n_log_n(table)
    diagonal = table.diagonal()
    row_deltas = _n_log_n(table + next_counts) - baseline
    column_deltas = _n_log_n(table + prev_counts[:, None]) - baseline
    diagonal_deltas = (
        _n_log_n(diagonal + next_counts + prev_counts + self_loops)
        - baseline.diagonal()
    )
    return (
        row_deltas.sum(axis=1)
        + column_deltas.sum(axis=0)
        - row_deltas.diagonal()
        - column_deltas.diagonal()
        + diagonal_deltas
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
