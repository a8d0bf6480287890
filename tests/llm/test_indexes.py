"""Check suffix arrays, wavelet trees and FM-indexes against brute-force implementations."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshotlake.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from snapshotlake.llm.suffix_array import (
    build_lcp_array,
    search_suffix_array,
    build_suffix_array,
)

RUNS = st.tuples(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"]), st.integers(1, 90)
)
DATA = st.lists(RUNS, min_size=1, max_size=8).map(
    lambda runs: b"".join(a * n for a, n in runs)
)
SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=4)


def to_byte_array(data):
    return np.frombuffer(data, np.uint8)


@settings(deadline=None)
@given(DATA, st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_brute_force(data, max_lcp):
    suffix_array = build_suffix_array(to_byte_array(data))
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [
        min(len(commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        build_lcp_array(to_byte_array(data), suffix_array, max_lcp).tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(DATA, DATA, st.integers(1, 6))
def test_suffix_array_search_matches_substring_search(data, query, width):
    data, query = data * width, query * width
    suffix_array = build_suffix_array(to_byte_array(data))
    offsets = np.arange(len(query) - width + 1)
    matches = search_suffix_array(
        to_byte_array(data),
        suffix_array[suffix_array <= len(data) - width],
        to_byte_array(query),
        offsets,
        width,
    )
    for offset, start in enumerate(matches):
        pattern = query[offset : offset + width]
        assert data.startswith(pattern, start) if start >= 0 else pattern not in data


def test_wavelet_tree_has_correct_ranks_and_size_near_entropy():
    rng = np.random.default_rng(1)
    _, sequence = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, 20_001, (2, 300))
    expected = [
        [(sequence[:pos] == c).sum() for c, pos in zip(symbols, row)]
        for row in positions
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    entropy = -np.log2(np.bincount(sequence)[sequence] / len(sequence)).sum()
    assert (
        tree.bits
        < entropy + len(sequence) / 2
        < len(sequence) * np.log2(sequence.max())
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 6), st.integers(1, 2))
def test_matching_statistics_and_long_matches(
    indexed_texts, query_texts, min_length, min_count
):
    corpus, query = (
        bytes(symbol for text in texts for symbol in [*text, SEPARATOR])
        for texts in ([[1, 2, 3], *indexed_texts], query_texts)
    )

    def is_match(pattern):
        count = sum(corpus.startswith(pattern, i) for i in range(len(corpus)))
        return SEPARATOR not in pattern and count >= min_count

    ends = np.arange(len(query))
    expected = [
        max(n for n in range(end + 1) if is_match(query[end - n : end])) for end in ends
    ]
    index = FMIndex(to_byte_array(corpus).astype(np.int32))
    actual = index.matching_statistics(
        to_byte_array(query), ends, np.full(len(ends), min_count)
    )
    assert actual.tolist() == expected

    spans = [
        (end - length, end)
        for end, length in enumerate(expected)
        if length >= min_length
    ]
    reported = index.long_matches(
        to_byte_array(query), min_length, np.full(len(query_texts), min_count)
    )
    assert (
        set(dict(spans).items()) <= set(map(tuple, reported.T.tolist())) <= set(spans)
    )
