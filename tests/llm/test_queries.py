"""Test the corpus queries on the sample tables, extended with edge-case texts."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from snapshotlake.llm import queries, queries_sql
from snapshotlake.llm.tokenization import resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, run_concurrently
from tests.llm.test_packing import count_valid_sequences, sequences_needed
from tests.llm.test_repeats import find_repeated_spans
from tests.llm.test_token_counts import unigram_lengths
from tests.support import assert_same_rows, collect_sorted, run_sql_on_tables

REFERENCE_SQL = {
    "near_duplicates": queries_sql.NEAR_DUPLICATES,
    "class_model_scores": queries_sql.UNIGRAM_SCORES,
    "repeated_words": queries_sql.REPEATED_WORDS,
    "url_verdicts": queries_sql.URL_RULE_MATCHES,
    "quality_verdicts": queries_sql.TEXT_STATISTICS,
}
OTHER_QUERIES = (
    "packed_pieces",
    "languages",
    "repeated_bytes",
    "benchmark_leaks",
    "token_counts",
)


@pytest.fixture(scope="module")
def tables(regular_dir):
    names = ("documents", "labels", "pages", "benchmark")
    inputs = {name: pq.read_table(f"{regular_dir}/{name}.parquet") for name in names}
    sample_docs = inputs["documents"].sort_by("doc_id")
    edge_case_rows = [
        {"doc_id": 10**12 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    inputs["documents"] = pa.concat_tables(
        [sample_docs, pa.Table.from_pylist(edge_case_rows, sample_docs.schema)]
    )
    doc_ids = inputs["documents"]["doc_id"].to_pylist()
    inputs["folds"] = pa.table(
        {"doc_id": doc_ids, "held_out": [is_held_out(doc_id, 7) for doc_id in doc_ids]}
    )
    return inputs


@pytest.fixture(scope="module")
def texts(tables):
    return {
        doc_id: text or ""
        for doc_id, text in collect_sorted(tables["documents"], "doc_id", "text")
    }


@pytest.fixture(scope="module")
def result(spark, tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    jobs = {
        query: partial(getattr(queries, query), data_dir=str(data_dir))
        for query in (*REFERENCE_SQL, *OTHER_QUERIES)
    }
    futures = run_concurrently(spark, jobs)
    return lambda name: futures[name].result()


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(result, tables, name):
    expected = run_sql_on_tables(REFERENCE_SQL[name], **tables)
    assert_same_rows(result(name).select(range(expected.num_columns)), expected)


def test_class_model_outperforms_unigram_model_on_held_out_documents(result):
    held_out = result("class_model_scores").to_pandas().query("held_out")
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()


def test_repeated_bytes_match_brute_force(result, texts):
    reference = find_repeated_spans([text.encode() for text in texts.values()], 400)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remainder),
            len(spans),
            hashlib.sha256(bytes(remainder)).hexdigest(),
        )
        for (doc_id, text), (spans, remainder) in zip(
            texts.items(), reference, strict=True
        )
        for n_bytes in [len(text.encode())]
    ]
    assert collect_sorted(result("repeated_bytes")) == expected


def test_removal_threshold_is_400_bytes_regardless_of_word_count(spark, folder):
    # Synthetic data: multi-word passages of 399 and 400 bytes, and a single 400-byte word.
    passages = [
        generate_text("stays", 100)[:399],
        generate_text("goes", 100)[:400],
        "é" * 200,
    ]
    doc_texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "#%"
    ]
    pq.write_table(
        pa.table({"doc_id": range(6), "text": doc_texts}), f"{folder}/documents.parquet"
    )
    assert collect_sorted(
        queries.repeated_bytes(spark, folder), "doc_id", "n_bytes", "n_removed"
    ) == [
        (0, 401, 0),
        (1, 401, 0),
        (2, 402, 400),
        (3, 402, 400),
        (4, 402, 400),
        (5, 402, 400),
    ]


def test_packed_pieces_match_tokenizer_ids(result, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_file(queries.PACKING_TOKENIZER))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    packed_table = result("packed_pieces")
    assert (
        collect_sorted(packed_table, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    expected_sequence_count = sequences_needed(packed_table["length"].to_pylist(), 2048)
    assert count_valid_sequences(packed_table, 2048) == expected_sequence_count


def test_token_counts_match_tokenizer(result, texts):
    lengths = unigram_lengths(
        resolve_tokenizer_file(queries.COUNTING_VOCABULARY), texts.values()
    )
    assert collect_sorted(result("token_counts"), "doc_id", "n_tokens") == list(
        zip(texts, lengths)
    )


def test_flags_documents_containing_benchmark_items(result, tables, texts):
    items = [
        (item_id, text.casefold())
        for item_id, text in collect_sorted(tables["benchmark"])
    ]
    casefolded = {doc_id: text.casefold() for doc_id, text in texts.items()}
    expected = [
        (doc_id, tuple(item_id for item_id, item in items if item in text))
        for doc_id, text in casefolded.items()
    ]
    assert collect_sorted(result("benchmark_leaks"), "doc_id", "item_ids") == expected


def test_language_predictions_are_accurate_on_held_out_documents(result, tables):
    predictions = result("languages").join(tables["documents"], "doc_id").to_pandas()
    assert list(predictions.held_out) == [
        is_held_out(doc_id, 4) for doc_id in predictions.doc_id
    ]
    eval_set = predictions[predictions.held_out & predictions.lang.notna()]
    assert (eval_set.lang == eval_set.lang_pred).mean() > 0.98


def test_quality_verdicts_match_labels(result, tables):
    labeled_table = result("quality_verdicts").join(
        tables["labels"], "doc_id", join_type="inner"
    )
    eval_set = labeled_table.to_pandas().query("not base_failed")
    assert (eval_set.kept == (eval_set.quality == 1)).mean() > 0.95
