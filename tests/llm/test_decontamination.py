"""Decontamination detects injected benchmark items without false positives."""

import numpy as np
import pytest

from snapshotlake.llm.decontamination import drop_contaminated, find_leaks
from snapshotlake.llm.simhash import HammingIndex, SlidingSimHash
from snapshotlake.llm.texts import mix64
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import make_df, collect_sorted

BENCHMARK_SCHEMA = "item_id bigint, text string"


def planted(passage, words=60):
    return f"{generate_text('before' + passage, words)} {passage} {generate_text('after' + passage, words)}"


@pytest.mark.parametrize("width", [1, 12, 85, 300])
def test_sliding_simhash_matches_weighted_bitwise_majority(width):
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 5, 400).astype(np.uint64)
    weights = rng.integers(1, 4, 400)
    signs = (
        np.unpackbits(mix64(hashes).view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    )
    bit_sums = [
        weights[i : i + width] @ signs[i : i + width] for i in range(401 - width)
    ]
    expected = np.packbits(np.array(bit_sums) > 0).view(np.uint64)
    assert np.array_equal(
        SlidingSimHash(hashes, weights, width).fingerprints(width), expected
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 4), (3, 2), (5, 3), (7, 4), (9, 5)])
def test_hamming_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(3)
    fingerprints = mix64(np.arange(1, 201, dtype=np.uint64))
    noise = np.packbits(rng.random((5_000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 5_000) ^ noise
    batches = HammingIndex(fingerprints, radius, blocks).near(queries)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert {pair for batch in batches for pair in zip(*batch)} == set(zip(*expected))


def test_finds_items_of_varying_length_across_blocks(spark):
    items = [
        generate_text(f"item{num_words}", num_words)
        for num_words in [*range(5, 70), 130, 500]
    ]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(items), (0, items[0]), (90, None), (91, "one")],
    )
    texts = [
        *map(planted, items),
        planted(items[9], words=20_000),
        *EDGE_CASE_TEXTS,
        generate_text("clean", 900),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark_df, block_words=1_500)
    expected = [((item_id, 1.0),) for item_id in [*range(len(items)), 9]] + [()] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert collect_sorted(leaks_df, "doc_id", "leaks") == list(enumerate(expected))


def test_truncated_and_edited_copy_detection_matches_brute_force(spark):
    def get_shingles(words):
        return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}

    def compute_max_containment(item_words, doc_words):
        item_shingles = get_shingles(item_words)
        window_size = len(item_words) + 2 * (len(item_words) // 4)
        overlaps = (
            item_shingles & get_shingles(doc_words[i : i + window_size])
            for i in range(len(doc_words))
        )
        return max(sum(map(len, overlap)) for overlap in overlaps) / sum(
            map(len, item_shingles)
        )

    items = [
        generate_text(f"short{item_id}", 5 + item_id % 36) for item_id in range(180)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        words = item.split()
        truncated = [words[1:], words[:-1], words[1:-1], words[:-2], words[3:]]
        padded = [*words[:5], generate_text(item_id, len(words) // 3), *words[5:]]
        for variant in [
            *map(" ".join, [*truncated, padded]),
            replace_words(item, 0),
            replace_words(item, len(words) - 1),
        ]:
            texts.append(planted(variant, words=10))
            containment = compute_max_containment(words, texts[-1].split())
            expected.append(
                ((item_id, pytest.approx(containment)),) if containment >= 0.8 else ()
            )
    leaks_df = find_leaks(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert collect_sorted(leaks_df, "doc_id", "leaks") == list(enumerate(expected))


def test_drops_near_duplicates_and_keeps_low_overlap_documents(spark):
    item = generate_text("item", 54, letters="abcdéößxyz")
    prompt = generate_text("prompt", 40)
    words = item.split()
    contaminated = [
        item.upper(),
        "“" + "”,\xa0“".join(words) + "”",
        " ".join(words[:48]),
        " ".join([*words[:20], "an", "inserted", "remark", *words[20:]]),
        *(replace_words(item, position) for position in range(54)),
    ]
    clean = [
        " ".join(words[::-1]),
        " ".join(words[:27]),
        replace_words(item, *range(0, 54, 6)),
        prompt,
    ]
    halves = [" ".join(words[:27]), " ".join(words[27:])]
    items = [item, *(f"{prompt} {generate_text(seed, 6)}" for seed in range(10))]
    corpus_df = documents(
        spark, [*halves, *map(planted, clean + contaminated)]
    ).coalesce(1)
    clean_df = drop_contaminated(
        corpus_df, make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    assert collect_sorted(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(halves + clean))
    ]
