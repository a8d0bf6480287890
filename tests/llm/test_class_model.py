"""The class-based language model recovers a synthetic grammar and gives normalized probabilities."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from snapshotlake.llm import class_model, word_contexts
from snapshotlake.llm.class_model import score_documents, train_class_model
from snapshotlake.llm.word_classes import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted

PARTS_OF_SPEECH = [
    [f"{part}{number}" for number in range(8)] for part in ("adj", "noun", "verb")
]


def sentence(seed):
    rng = random.Random(seed)
    return " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 4)))


def log_likelihood(bigrams, assignments, num_classes):
    table = count_class_bigrams(bigrams, assignments, num_classes)
    pair_counts, class_counts = (
        counts[counts > 0] for counts in (table, table.sum(axis=0))
    )
    return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(class_counts)


def classes_by_word(model):
    word_units = collect_sorted(model.vocabulary, "word", "unit")
    return {word.decode(): model.unit_classes[unit] for word, unit in word_units}


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(documents(spark, map(sentence, range(400))), classes=4)


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(6).zipf(1.3, 3_000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    assignments = exchange_classes(bigrams, 5, passes=50)
    best_score = log_likelihood(bigrams, assignments, 5)
    for word, target_class in np.ndindex(24, 4):
        reassigned = np.where(np.arange(25) == word + 1, target_class + 1, assignments)
        assert log_likelihood(bigrams, reassigned, 5) <= best_score + 1e-6


def test_learned_classes_match_parts_of_speech(model):
    word_to_class = classes_by_word(model)
    actual = [{word_to_class[word] for word in part} for part in PARTS_OF_SPEECH]
    assert sorted(map(sorted, actual)) == [[1], [2], [3]]


def test_batched_search_finds_best_class_for_each_word():
    rng = np.random.default_rng(7)
    tokens = rng.zipf(1.3, 600) % 40
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    assignments = np.append(0, rng.integers(1, 6, 39))
    self_loops = bigrams.diagonal()
    outgoing, incoming = (
        (counts - np.diag(self_loops)) @ np.eye(6)[assignments]
        for counts in (bigrams, bigrams.T)
    )
    best = find_best_classes(
        count_class_bigrams(bigrams, assignments, 6),
        assignments,
        outgoing,
        incoming,
        self_loops,
    )
    for word in range(1, 40):
        scores = [
            log_likelihood(bigrams, np.where(np.arange(40) == word, c, assignments), 6)
            for c in range(6)
        ]
        assert scores[best[word]] == pytest.approx(max(scores[1:]), abs=1e-5)


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    parts = [
        [f"{part[0]}-{number}-ing" for number in range(1_000)]
        for part in PARTS_OF_SPEECH
    ]
    rng = random.Random(1)
    texts = [*map(sentence, range(8_000))]
    for position, part in enumerate(parts):
        for word in part * 12:
            words = [*map(rng.choice, PARTS_OF_SPEECH)]
            texts.append(" ".join([*words[:position], word, *words[position + 1 :]]))
    trained_model = train_class_model(
        documents(spark, texts), classes=4, broadcast_words=100
    )
    word_to_class = classes_by_word(trained_model)
    assert sorted(sorted({word_to_class[word] for word in part}) for part in parts) == [
        [1],
        [2],
        [3],
    ]

    words = [part[0] for part in parts]
    corpus_df = documents(spark, [" ".join(words), " ".join(words[::-1])])
    (_, score), (_, reversed_score) = collect_sorted(
        score_documents(corpus_df, trained_model, 100), "doc_id", "score"
    )
    assert score > reversed_score + 5


def test_word_order_affects_class_score_but_not_unigram_score(spark, model):
    texts = ["adj1 noun2 verb3 ADJ4 noun5 verb6", "verb6 noun5 adj4 verb3 noun2 adj1"]
    scored_df = score_documents(documents(spark, texts), model)
    (_, base, score), (_, reversed_base, reversed_score) = collect_sorted(
        scored_df, "doc_id", "base_score", "score"
    )
    assert score > base == pytest.approx(reversed_base) and base > reversed_score


def test_sentence_probabilities_sum_to_expected_mass(spark, model):
    adjectives, nouns, verbs = PARTS_OF_SPEECH
    texts = [f"{a} {n} {v}" for a in adjectives for n in nouns for v in verbs]
    scored_df = score_documents(documents(spark, texts), model)
    total = sum(10**score for (score,) in collect_sorted(scored_df, "score"))
    end_probability = model.documents / ((model.tokens - model.documents) / 3)
    assert 0.95 * end_probability < total < end_probability


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, model):
    corpus_df = documents(
        spark, [*EDGE_CASE_TEXTS, *map(sentence, range(20)), "adj1 unseen verb2"]
    )
    partial_broadcast, full_broadcast = (
        collect_sorted(score_documents(corpus_df, model, size)) for size in (5, 1_000)
    )
    assert (
        np.allclose(partial_broadcast, full_broadcast)
        and np.isfinite(full_broadcast).all()
    )
    assert full_broadcast[0][1:3] == (1, 1) and full_broadcast[-1][1:3] == (4, 3)


def test_distributed_exchange_keeps_class_table_exact_without_full_recount(spark):
    tokens = np.random.default_rng(8).zipf(1.2, 60_000) % 1_200
    bigrams = np.zeros((1_200, 1_200))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 3)

    def generate_bigrams(batches):
        return (
            (tokens, np.roll(tokens, -1))
            for batch in batches
            for _ in range(len(batch))
        )

    contexts = word_contexts.count_contexts(
        spark.range(3, numPartitions=2), generate_bigrams, 180_000
    )
    initial = np.append(0, 1 + np.arange(1_199) % 5)
    table = word_contexts.class_table(contexts, initial, 6)
    assert np.array_equal(table, count_class_bigrams(bigrams, initial, 6))
    with mock.patch.object(word_contexts, "class_table", side_effect=AssertionError):
        assignments, table = word_contexts.exchange_classes_distributed(
            contexts, initial, table, passes=2
        )
    assert np.array_equal(table, count_class_bigrams(bigrams, assignments, 6))
    assert log_likelihood(bigrams, assignments, 6) > log_likelihood(bigrams, initial, 6)


def test_incremental_block_merge_preserves_all_counts():
    first = np.repeat([3, 10], [510, 1])
    second = np.repeat([10, 17], [510, 1])
    partial_counts = word_contexts._partition_bigram_counts(
        [(first, second)] * 9, blocks=7
    )
    with mock.patch.object(word_contexts, "_MERGED_AT_ONCE", 4):
        (merged,) = word_contexts._unpack_contexts(
            [word_contexts._merge_partial_counts(partial_counts, blocks=7)]
        )
    sums = np.zeros((18, 36), int)
    np.add.at(
        sums, (np.repeat(merged.units, merged.sizes), merged.neighbors), merged.counts
    )
    assert sums[[3, 10, 10, 17], [20, 7, 34, 21]].tolist() == [4_590, 4_590, 9, 9]
    assert sums.sum() == 2 * 9 * 511


def test_vocabulary_lookup_handles_hash_collisions():
    def hash_by_length(words):
        return np.array([len(word) for word in words.to_pylist()], np.uint64)

    vocabulary = pa.table({"word": [b"cat", b"a"], "count": [2, 3], "unit": [600, 601]})
    words = pa.array([b"dog", b"cat", b"horse", b"a", b"an"], pa.large_binary())
    with mock.patch.object(class_model, "_hashes", hash_by_length):
        indices = class_model._lookup_word_indices(
            words, class_model._sort_by_hash(vocabulary)
        )
    assert indices.tolist() == [-1, 1, -1, 0, -1]
