"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest

from snapshotlake.llm import near_duplicates
from snapshotlake.llm.lsh_forest import generate_candidate_pairs, required_tree_count
from snapshotlake.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from snapshotlake.llm.shingles import ShingleSets
from snapshotlake.llm.texts import Texts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lowered,
    generate_text,
    split_words,
)
from tests.support import make_df, sort_rows, collect_sorted

LEAF_SCHEMA = "root bigint, node bigint, branch bigint, population bigint"


def shingle_set(text):
    words = split_words(lowered(text))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts, threshold_percent):
    shingles, group_ids = [shingle_set(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = (
                [min_id if gid == max_id else gid for gid in group_ids]
                if min_id < max_id
                else group_ids
            )
    return [
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def test_groups_match_brute_force_for_dense_clusters_near_threshold(spark):
    rng = random.Random(5)
    template = generate_text("template", 110)
    edit_chain = [generate_text("chain", 90)]
    for step in range(40):
        edit_chain.append(
            replace_words(edit_chain[-1], rng.randrange(90), tag=f"step{step}x")
        )
    # The template is not in the corpus, so variants match only when two edits are close together.
    variants = [
        replace_words(template, *rng.sample(range(110), 2), tag=f"v{n}x")
        for n in range(300)
    ]
    original = generate_text("original", 80)
    star_cluster = [
        replace_words(original, rng.randrange(80), tag=f"s{n}x") for n in range(120)
    ]
    at_threshold = [generate_text("edge", n_words) for n_words in (21, 24, 29)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *variants,
        *star_cluster,
        original,
        original.upper(),
        *at_threshold,
    ]
    rng.shuffle(texts)
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    with mock.patch.object(near_duplicates, "_confirmed", record_pair_count):
        groups_df = near_duplicate_groups(
            documents(spark, texts), SimilarityRule(percent=85)
        )
    assert collect_sorted(groups_df) == brute_force_groups(texts, 85)
    assert len(pair_counts) == 2 and sum(pair_counts) < 10 * len(texts)


def test_keeps_exactly_one_row_per_group(spark):
    text, other_text, no_id_text = (generate_text(seed, 100) for seed in range(3))
    expected_rows = [
        (2, text),
        (7, other_text),
        (None, no_id_text),
        (8, None),
        (9, " "),
        (9, " "),
    ]
    duplicate_rows = [
        (2, text),
        (3, replace_words(text, 50)),
        (None, other_text),
        (None, no_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, duplicate_rows + expected_rows)
    )
    assert collect_sorted(deduplicated_df) == sort_rows(expected_rows)


def test_minhash_estimates_jaccard_similarity():
    texts = [
        generate_text(1, 300),
        replace_words(generate_text(1, 300), *range(0, 300, 25)),
    ]
    set_a, set_b = map(shingle_set, texts)
    signature_a, signature_b = ShingleSets.of(Texts.of(pa.array(texts)), 5).min_hashes(
        4_000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        len(set_a & set_b) / len(set_a | set_b), abs=0.03
    )
    assert (1 - 0.8**5) ** required_tree_count(0.8, 1e-6) <= 1e-6


def test_candidate_regions_are_deeper_in_dense_trees(spark):
    branches = [0x0101, 0x0102, 0x0103, 0x0201, 0x0202]
    dense_rows = [(1, node, branch << 48, 5) for node, branch in enumerate(branches)]
    sparse_rows = [(2, node, -node << 56, 3) for node in (7, 8, 9)]
    leaves_df = make_df(spark, LEAF_SCHEMA, dense_rows + sparse_rows)
    pairs_df = generate_candidate_pairs(
        leaves_df, region_size=3, crowd_partners=3, keep=lambda df: df
    )
    region_pairs = {(1, 0), (2, 0), (2, 1), (4, 3), (8, 7), (9, 7), (9, 8)}
    adjacent_pairs = {(3, 2)}
    hub_pairs = {(4, 0), (4, 1), (4, 2)}
    assert set(collect_sorted(pairs_df)) == region_pairs | adjacent_pairs | hub_pairs
