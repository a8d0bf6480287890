"""Test every operator with null IDs, duplicate rows, column name collisions and empty tables."""

import pytest
from pyspark.sql.functions import lit

from snapshotlake.llm.byte_repeats import remove_repeated_bytes
from snapshotlake.llm.class_model import score_documents, train_class_model
from snapshotlake.llm.decontamination import find_leaks
from snapshotlake.llm.language_id import identify_language, train_language_model
from snapshotlake.llm.near_duplicates import near_duplicate_groups
from snapshotlake.llm.packing import pack_best_fit
from snapshotlake.llm.quality import score_quality, train_quality_model
from snapshotlake.llm.token_counts import with_token_counts
from snapshotlake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_file
from snapshotlake.llm.url_filter import classify_urls
from snapshotlake.llm.word_repeats import remove_repeated_words
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    run_concurrently,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

TEXT = generate_text("repeated", 90)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "same id, other text"),
    (None, "no id"),
    (None, None),
    (2, ""),
]


def leaks(rows):
    return find_leaks(rows, rows.selectExpr("doc_id AS item_id", "text"))


def packed(rows):
    pieces_df = tokenize_into_pieces(rows, resolve_tokenizer_file("word_bpe_49k.json"))
    return pack_best_fit(with_clashing_columns(pieces_df))


def quality(rows):
    return score_quality(
        rows, train_quality_model(rows, rows.withColumn("quality", lit(1)))
    )


def languages(rows):
    model = train_language_model(rows.withColumn("lang", lit("xx")), steps=1)
    return identify_language(rows, model)


# Each case is (operator, output column, expected values in sorted order).
CASES = {
    "near": (near_duplicate_groups, "component_id", [None, None, 1, 1, 1, 2]),
    "packing": (packed, "piece", [0] * 6),
    "scores": (
        lambda df: score_documents(df, train_class_model(df)),
        "n_known",
        [1, 1, 3, 5, 91, 91],
    ),
    "words": (remove_repeated_words, "spans", [()] * 4 + [((0, 90),)] * 2),
    "bytes": (remove_repeated_bytes, "spans", [()] * 4 + [((0, len(TEXT)),)] * 2),
    "urls": (lambda rows: classify_urls(rows, [], []), "verdict", ["block"] * 6),
    "quality": (quality, "base_failed", [False] * 2 + [True] * 4),
    "leaks": (leaks, "leaks", [()] * 4 + [((1, 1.0),)] * 2),
    "languages": (languages, "lang_pred", ["und"] * 2 + ["xx"] * 4),
    "tokens": (
        lambda rows: with_token_counts(
            rows, resolve_tokenizer_file("piece_bpe_32k.model")
        ),
        "doc_id",
        [None, None, 1, 1, 1, 2],
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    def make_job(operator, rows):
        return lambda session: operator(
            with_clashing_columns(make_df(session, DOCUMENT_SCHEMA, rows))
        )

    jobs = {
        (name, len(rows)): make_job(CASES[name][0], rows)
        for name in CASES
        for rows in (ROWS, [])
    }
    return run_concurrently(spark, jobs)


@pytest.mark.parametrize("name", CASES)
def test_processes_every_row_and_preserves_passthrough_columns(results, name):
    _, column, expected = CASES[name]
    result = results[name, len(ROWS)].result()
    assert [value for (value,) in collect_sorted(result, column)] == expected
    assert len(set(result.column_names)) == result.num_columns
    for passthrough_column in {"key", "row", "added", "a.b"} & set(result.column_names):
        assert set(result[passthrough_column].to_pylist()) == {passthrough_column}


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_result_with_same_columns(results, name):
    empty, non_empty = (
        results[name, row_count].result() for row_count in (0, len(ROWS))
    )
    assert empty.num_rows == 0 and empty.column_names == non_empty.column_names
