"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapshotlake.llm.queries import PACKING_TOKENIZER
from snapshotlake.llm.tokenization import resolve_tokenizer_file
from snapshotlake.sources.scratch import OUTPUT_SETTING
from tests.llm.corpora import (
    CLASHING_NAMES,
    replace_words,
    generate_text,
    run_concurrently,
)
from tests.support import collect_sorted

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CLASHING_NAMES, pa.string())
)
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 55)
ORIGINAL = generate_text("original", 200)
TEXTS = [
    (0, "Spaced  oddly,\n\tbut clean. " + generate_text(0, 3_000)),
    (1, None),
    (2, "12345"),
    (3, ORIGINAL),
    (3, ORIGINAL),
    (4, replace_words(ORIGINAL, 100)),
    (5, f"{generate_text(5, 80)}\n{PASSAGE}\nThe end."),
    (6, PASSAGE),
    (7, f"{generate_text(7, 80)} {ITEM}"),
    (None, generate_text(8, 30)),
]


def run_in(folder, texts, session):
    """Write the input tables to `folder`, run the pipeline and return its final output."""
    extra_columns = {name: name for name in CLASHING_NAMES} | {"lang": "xx"}
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **extra_columns}
        for doc_id, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), folder / "benchmark.parquet"
    )
    session.conf.set(OUTPUT_SETTING, str(folder / "stages"))
    return corpus_pipeline.run(session, str(folder))


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    corpora = {"planted": TEXTS, "empty": []}
    folders = {name: tmp_path_factory.mktemp(name) for name in corpora}
    jobs = {
        name: partial(run_in, folders[name], texts) for name, texts in corpora.items()
    }
    stage_outputs = {}
    for name, future in run_concurrently(spark, jobs).items():
        final_output, (run_dir,) = future.result(), (folders[name] / "stages").iterdir()
        stage_outputs[name] = [
            pq.read_table(run_dir / stage) for stage, _ in corpus_pipeline.STAGES
        ]
        assert collect_sorted(final_output) == collect_sorted(stage_outputs[name][-1])
    return stage_outputs


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(runs):
    *filtered_tables, _ = runs["planted"]
    assert [
        [doc_id for (doc_id,) in collect_sorted(table, "doc_id")]
        for table in filtered_tables
    ] == [
        [None, 0, 3, 3, 4, 5, 6, 7],
        [None, 0, 3, 5, 6, 7],
        [None, 0, 3, 5, 7],
        [None, 0, 3, 5],
    ]
    for table in filtered_tables:
        assert (table.schema.names, table.schema.types) == (SCHEMA.names, SCHEMA.types)
        assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def test_packed_tokens_match_deduplicated_text(runs):
    *_, cleaned_table, packed_table = runs["planted"]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(PACKING_TOKENIZER)))
    pieces = collect_sorted(packed_table, "doc_id", "piece", "ids")
    expected = dict(TEXTS) | {5: f"{generate_text(5, 80)}\nThe end."}
    for doc_id, text, n_chars in collect_sorted(
        cleaned_table, "doc_id", "text", "n_chars"
    ):
        assert (text, n_chars) == (expected[doc_id], len(expected[doc_id]))
        packed_ids = np.frombuffer(
            b"".join(ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id),
            "<u4",
        )
        assert packed_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_empty_corpus_produces_empty_stage_outputs(runs):
    assert [table.num_rows for table in runs["empty"]] == [0] * len(
        corpus_pipeline.STAGES
    )
