"""Score document quality with two rule-based filters and a calibrated logistic regression.

The features are the word unigrams, word bigrams and character trigrams of the whole text, hashed
into a fixed number of buckets. A bucket's value is the square root of its relative frequency in the
text, which gives every vector unit L2 norm and lets a linear model capture n-gram diversity.
"""

from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from snapshotlake.llm.tables import uniform_sample, with_struct_fields
from snapshotlake.llm.tasks import CHUNK_BYTES, map_texts, encode_utf8
from snapshotlake.llm.text_stats import STATISTICS, compute_text_statistics
from snapshotlake.llm.texts import (
    Texts,
    sizes_to_bounds,
    bounds_to_text_indices,
    run_start_mask,
    struct_column,
    sum_by_text,
    full_window_mask,
)
from snapshotlake.sources.scratch import materialized

_BUCKET_BITS = 18
_WORD_GRAMS = (1, 2)
_CHARACTER_GRAMS = (3,)
_GRAM_MULTIPLIER = 0x9E3779B1

# The labelled texts are split into this many folds, and one is held out for calibration.
_CALIBRATION_FOLDS = 5
_SHARD_ROWS = 2_000
_STEPS = 6 * _SHARD_ROWS
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket weights, plus the slope and intercept that calibrate margins to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: Texts) -> np.ndarray:
        """Return the weighted sum of each text's features."""
        buckets, values, bounds = extract_hashed_features(texts)
        return sum_by_text(self.weights.take(buckets) * values, bounds)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(self.slope * self.margins(texts) + self.intercept)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000
) -> QualityModel:
    """Train on at most ``sample_rows`` full texts whose ``quality`` in ``labels`` is 0 or 1.

    Null ids, other labels and ids with conflicting labels are excluded. Tasks fit shards of the
    sample by stochastic gradient descent, and their weights are averaged (Zinkevich et al., 2010).
    Platt scaling on a 20% holdout then calibrates the probabilities. Without any labels the
    model predicts 0.5 for every text.
    """
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = broadcast(
        uniform_sample(valid_labels, xxhash64("doc_id"), sample_rows)
    )
    labelled_df = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    with materialized(sample.withColumn("draw", xxhash64("text"))) as sample:
        is_held_out = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0
        model = QualityModel(_fit(sample.where(~is_held_out)))
        margin = map_texts(
            lambda texts: pa.array(model.margins(texts)), "double", "text"
        )
        calibration_data = sample.where(is_held_out).select(margin, "label").toArrow()
    return QualityModel(
        model.weights,
        *fit_platt_scaling(*(column.to_numpy() for column in calibration_data)),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the ``compute_text_statistics`` counts, ``base_failed``, ``kept`` and ``probability``.

    ``base_failed`` flags texts with too few words or too many repeated words, including null and
    empty texts. ``kept`` flags the remaining texts whose probability meets the threshold.
    """

    def score_batch(texts: Texts) -> pa.Array:
        counts = compute_text_statistics(texts)
        probability = model.probabilities(texts).round(6)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        fails_rules = (n_words < thresholds.min_words) | is_repetitive
        passes_filter = ~fails_rules & (probability >= thresholds.min_probability)
        return struct_column(
            **counts,
            base_failed=fails_rules,
            kept=passes_filter,
            probability=probability,
        )

    count_fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    schema = f"struct<{count_fields}, base_failed: boolean, kept: boolean, probability: double>"
    return with_struct_fields(documents, map_texts(score_batch, schema, "text"))


def extract_hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature vectors in CSR form: buckets, values and per-text bounds."""
    words = texts.words()
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    sequences = [
        (words.hashes().astype(np.uint32), words.bounds, _WORD_GRAMS),
        (
            code_points,
            sizes_to_bounds([len(text) for text in decoded]),
            _CHARACTER_GRAMS,
        ),
    ]
    # Each key packs a text index followed by a bucket, so one sort counts the n-grams of all texts.
    key_type = np.min_scalar_type((len(texts) + 1) << _BUCKET_BITS)
    prefixes = np.arange(len(texts) + 1, dtype=key_type) << _BUCKET_BITS
    keys = []
    for tokens, bounds, widths in sequences:
        prefix = np.repeat(prefixes[:-1], np.diff(bounds))
        for width in widths:
            keys.append(
                (prefix | _ngram_buckets(tokens, width))[
                    full_window_mask(bounds, width)
                ]
            )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    bounds = np.searchsorted(keys[run_starts], prefixes)
    totals = np.diff(np.searchsorted(keys, prefixes))
    frequencies = (
        np.diff(run_starts, append=len(keys)) / totals[bounds_to_text_indices(bounds)]
    )
    buckets = (keys[run_starts] & ((1 << _BUCKET_BITS) - 1)).astype(np.int32)
    return buckets, np.sqrt(frequencies, dtype=np.float32), bounds


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999) by Newton's method."""
    n_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return tuple(coefficients.tolist())


def _ngram_buckets(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the hash bucket of the ``width``-token n-gram starting at each position."""
    padded = np.append(tokens, np.zeros(width, np.uint32))
    hashes = np.full_like(tokens, width)
    for offset in range(width):
        hashes ^= padded[offset : offset + len(tokens)]
        hashes *= _GRAM_MULTIPLIER
    return hashes >> (32 - _BUCKET_BITS)


def _fit(train_df: DataFrame) -> np.ndarray:
    """Fit each shard of (text, label, draw) rows independently and average the weights."""
    n_shards = max(-(-train_df.count() // _SHARD_ROWS), 1)
    by_shard = train_df.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(n_shards))
    ).groupBy("shard")
    shard_weights = by_shard.applyInArrow(_fit_shard, "bucket int, weight double")
    weight_sums = (
        shard_weights.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return weights


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit one shard with SGD. The bias is discarded, since calibration sets the intercept."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    vectors = []
    for texts in Texts.of(shard["text"].combine_chunks()).chunks(CHUNK_BYTES):
        buckets, values, bounds = extract_hashed_features(texts)
        vectors += zip(
            np.split(buckets, bounds[1:-1]), np.split(values, bounds[1:-1]), strict=True
        )
    weights, bias = np.zeros(1 << _BUCKET_BITS), 0.0
    examples = cycle(zip(vectors, shard["label"].to_pylist(), strict=True))
    for learning_rate, ((buckets, values), label) in zip(
        np.linspace(_LEARNING_RATE, 0, _STEPS), examples
    ):
        active_weights = weights.take(buckets)
        step = learning_rate * (label - _sigmoid(active_weights @ values + bias))
        weights.put(buckets, active_weights + step * values)
        bias += step
    nonzero_buckets = np.flatnonzero(weights)
    return pa.table(
        {"bucket": nonzero_buckets.astype(np.int32), "weight": weights[nonzero_buckets]}
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
