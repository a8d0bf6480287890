"""Test byte- and word-level substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pyarrow as pa

from snapshotlake.llm import byte_repeats, passages
from snapshotlake.llm.byte_repeats import remove_repeated_bytes
from snapshotlake.llm.word_repeats import remove_repeated_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted


def find_repeated_spans(sequences, width):
    """Yield each sequence's maximal spans covered by repeated windows, and its remaining items."""

    def iter_windows(sequence):
        return (
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        )

    counts = Counter(
        hash(window) for sequence in sequences for window in iter_windows(sequence)
    )
    for sequence in sequences:
        repeat_mask = np.zeros(len(sequence), bool)
        for start, window in enumerate(iter_windows(sequence)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + width] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(sequence)), repeat_mask.item)
            if is_repeated
        ]
        remainder = [
            item for item, is_repeated in zip(sequence, repeat_mask) if not is_repeated
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs), remainder


def make_overlapping_texts():
    """Build exact and near duplicates, periodic texts, and many distinct texts sharing a passage."""
    rng = random.Random(3)
    shared_passage = generate_text("quoted", 14)
    base = generate_text("base", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:7],
        base,
        replace_words(base, 30, 35, 120),
        base.replace(" ", " \n"),
    ]
    texts += [
        f"{generate_text(n, 9)} {shared_passage} {generate_text(n // 2 + 0.5, 3)} {generate_text(-n, 9)}"
        for n in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 150))) for _ in range(40)]
    texts += [
        f"{generate_text('head', 40)} {generate_text('twice', 12)} gap {generate_text('twice', 12)}",
        "yo " * 13,
    ]
    return [
        *texts,
        *[generate_text("copied", 40)] * 150,
        generate_text("long", 20_000) + " " + base[:300],
    ]


def test_removes_repeated_bytes_with_skewed_anchors(spark):
    texts = make_overlapping_texts()
    with mock.patch.object(
        passages, "_repeats", wraps=passages._repeats
    ) as repeats_spy:
        result_df = remove_repeated_bytes(
            documents(spark, texts), width=48, shard_bytes=2_000
        )
    assert repeats_spy.call_count > 1
    expected = find_repeated_spans([(text or "").encode() for text in texts], 48)
    expected_rows = [
        (doc_id, spans, bytes(remainder))
        for doc_id, (spans, remainder) in enumerate(expected)
    ]
    assert collect_sorted(result_df, "doc_id", "spans", "remainder") == expected_rows


def test_removes_repeated_words_with_skewed_anchors(spark):
    texts = make_overlapping_texts()
    with mock.patch.object(
        passages, "_repeats", wraps=passages._repeats
    ) as repeats_spy:
        result_df = remove_repeated_words(
            documents(spark, texts), width=12, shard_words=1_500
        )
    assert repeats_spy.call_count > 1
    actual = collect_sorted(result_df, "doc_id", "spans", "remainder", "n_words")
    expected = find_repeated_spans([tuple(split_words(text)) for text in texts], 12)
    assert [
        (spans, split_words(remainder)) for _, spans, remainder, _ in actual
    ] == list(expected)
    assert [n_words for *_, n_words in actual] == [
        len(split_words(text)) for text in texts
    ]
    assert all(
        remainder == (texts[doc_id] or "")
        for doc_id, spans, remainder, _ in actual
        if not spans
    )


def test_shards_that_share_an_anchor_are_merged():
    texts = pa.array(
        [b"..needle--", b"0123456789", b"abcdefghij", b"+needle+++", b"klmnopqrst"]
    )
    finder = byte_repeats._SuffixArrayRepeatFinder(width=6, block_symbols=40)
    spans = finder.search(
        texts, copies=np.ones(5, int), anchors=np.array([7, 7, 7, 7, 8])
    )
    assert spans.tolist() == [[0, 2, 8], [3, 1, 7]]


def test_search_reads_materialized_passages_without_extra_shuffle(spark):
    original_search, plans = passages._search, []

    def record_plan(df, finder):
        plans.append(get_physical_plan(df))
        return original_search(df, finder)

    with mock.patch.object(passages, "_search", record_plan):
        result_df = remove_repeated_bytes(
            documents(spark, ["a-needle-b", "c+needle+d"]), width=6
        )
    assert collect_sorted(result_df, "remainder") == [(b"a--b",), (b"c++d",)]
    assert len(plans) == 1 and "Exchange" not in plans[0]
