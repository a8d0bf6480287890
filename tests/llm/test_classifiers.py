"""Tests for the language identification CNN and the quality regression model on held-out texts."""

import random

import numpy as np
import pytest

from snapshotlake.llm.byte_cnn import WINDOW_BYTES, ByteCNN
from snapshotlake.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from snapshotlake.llm.quality import (
    score_quality,
    fit_platt_scaling,
    train_quality_model,
)
from snapshotlake.llm.text_stats import STATISTICS
from tests.llm.corpora import documents, generate_text
from tests.support import make_df, collect_sorted

# Synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ["ka", "ti", "mo"],
    "bb": ["ki", "to", "ma"],
    "cc": ["ko", "ta", "mi"],
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def graded(number):
    """Return (text, quality label). Every fourth is uppercased or symbol-heavy, and labeled 0."""
    text = generate_text(number, 60)
    corrupted = text.upper() if number % 8 else text.replace(" ", " $$$ ")
    return (text, 1) if number % 4 else (corrupted, 0)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [(generate_language_text("aa", seed), "aa") for seed in range(100, 600)]
    rows += [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    labeled_df = make_df(spark, "text string, lang string", rows)
    return train_language_model(labeled_df, sample_rows=150, steps=80)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts, quality_labels = zip(*map(graded, range(600)))
    labels = [
        *enumerate(quality_labels),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9_999, 1),
    ]
    labels = make_df(spark, "doc_id bigint, quality int", labels)
    return train_quality_model(documents(spark, texts), labels, sample_rows=500)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    network = ByteCNN(
        *(param.astype(float) for param in vars(ByteCNN.untrained(3, rng)).values())
    )
    windows = rng.integers(0, 256, (WINDOW_BYTES + 4, 5))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        initial_loss = compute_loss()
        step = 1e-7 * gradient
        param += step
        assert compute_loss() - initial_loss == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )
        param -= step


def test_identifies_language_of_held_out_documents_from_full_text(
    spark, language_model
):
    cases = [
        (generate_language_text(lang, seed, 8), lang)
        for lang in SYLLABLES
        for seed in range(900, 930)
    ]
    cases += [
        (
            generate_language_text("aa", 1, 300)
            + " "
            + generate_language_text("bb", 2, 9_000).upper(),
            "bb",
        )
    ]
    cases += [(text, "und") for text in (None, "", "12 + 3 = 15 🙂")]
    predictions_df = identify_language(
        make_df(spark, "text string, lang string", cases), language_model
    )
    for expected, predicted, score in collect_sorted(
        predictions_df, "lang", "lang_pred", "score"
    ):
        assert predicted == expected and (
            score == 0 if expected == "und" else 0.5 < score <= 1
        )
    assert language_model.languages == tuple(SYLLABLES)


def test_drops_unidentified_and_mixed_language_texts(spark, language_model):
    mixed_text = " ".join(generate_language_text(lang, 1, 200) for lang in SYLLABLES)
    corpus_df = documents(
        spark, [generate_language_text("cc", 1), None, "42", mixed_text]
    )
    assert collect_sorted(drop_unidentified(corpus_df, language_model)) == [
        (0, generate_language_text("cc", 1))
    ]


def test_quality_predictions_match_held_out_labels(spark, quality_model):
    texts, labels = zip(*map(graded, range(1_000, 1_200)))
    scored_df = score_quality(documents(spark, texts), quality_model)
    _, kept_flags, probabilities = zip(
        *collect_sorted(scored_df, "doc_id", "kept", "probability")
    )
    assert list(kept_flags) == [label == 1 for label in labels]
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_heuristic_quality_rules_at_threshold_boundaries(spark, quality_model):
    repeated_ngram_text = "a b c d e " + generate_text(1, 39) + " a b c d e"
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é#\n \n<日>\né#\n \né# \né#": (5, 11, 6, 2, 0, True),
        "a b c d e f g h i": (9, 9, 0, 0, 0, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "z z z z z z": (6, 6, 0, 0, 6, True),
        repeated_ngram_text: (49, len(repeated_ngram_text) - 48, 0, 0, 10, True),
        repeated_ngram_text
        + " x": (50, len(repeated_ngram_text) - 47, 0, 0, 10, False),
    }
    scored_df = score_quality(documents(spark, cases), quality_model)
    rows = collect_sorted(scored_df, "text", *STATISTICS, "base_failed")
    assert {row[0]: row[1:] for row in rows} == cases
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(8)
    margins = rng.normal(0, 2, 50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(-(0.5 * margins + 1)))
    assert fit_platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.5, 1), abs=0.05
    )
    assert fit_platt_scaling(np.empty(0), np.empty(0)) == (0, 0)
