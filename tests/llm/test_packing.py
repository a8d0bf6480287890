"""Test that packing includes each token once and uses as few sequences as best-fit decreasing."""

import random
from bisect import bisect_left, insort
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from snapshotlake.llm.packing import assemble_sequences, pack_best_fit
from snapshotlake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> 2^3 ^ x ́y",
    *(generate_text(n, 7 * n) for n in range(30)),
]


def sequences_needed(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    rows = collect_sorted(packed_pieces, "sequence_id", "offset", "length")
    for _, pieces in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*pieces)
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
    return len({row[0] for row in rows})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_with_eos_appended(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    expected = []
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_ids in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    64 * piece_index,
                    len(piece_ids),
                    piece_ids.tobytes(),
                )
            )
    assert (
        collect_sorted(
            tokenize_into_pieces(
                documents(spark, TEXTS), resolve_tokenizer_file(name), 64
            )
        )
        == expected
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, TEXTS), resolve_tokenizer_file("word_bpe_49k.json"), 128
    )
    packed_df = pack_best_fit(pieces_df, 128)
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    rows = collect_sorted(packed_df, "sequence_id", "offset", "ids", "length")
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for sequence_id, offset, ids, _ in rows
    )
    assert len(sequences) == sequences_needed([length for *_, length in rows], 128)


def test_partitioned_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(4)
    lengths = [min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(20_000)]
    lengths += [200] * 10_000
    pieces_df = make_df(spark, "length bigint", [(length,) for length in lengths])
    packed_table = pack_best_fit(pieces_df, 512, lane_rows=3_000).toArrow()
    assert sorted(packed_table["length"].to_pylist()) == sorted(lengths)
    assert (
        count_valid_sequences(packed_table, 512) <= sequences_needed(lengths, 512) + 10
    )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_best_fit(make_df(spark, "length bigint", [(9,)]), 8)
