"""Test token counts against a reference unigram tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from snapshotlake.llm.texts import Texts
from snapshotlake.llm.token_counts import PieceCounter, with_token_counts
from snapshotlake.llm.tokenization import resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted

# Integer scores from a narrow range make ties between segmentations common.
SCORES = st.integers(-4, -1).map(float)
VOCABULARIES = st.dictionaries(
    st.text("abé ", min_size=1, max_size=4), SCORES, min_size=1
)


def unigram_lengths(model_file, texts):
    model = SentencePieceProcessor(model_file=str(model_file))
    # Exclude control pieces. Byte pieces are looked up by name, so their IDs can safely shift.
    piece_ids = [i for i in range(model.get_piece_size()) if not model.is_control(i)]
    tokenizer = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in piece_ids], 0, True
    )
    return [len(tokenizer.tokenize(model.normalize(text or ""))) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    VOCABULARIES, st.lists(st.text("abé 日!", max_size=30), max_size=4), st.booleans()
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    tokenizer = Unigram([*reserved, *scores.items()], 0, byte_fallback)
    counts = PieceCounter(scores, byte_fallback).count(
        Texts.of(pa.array(texts, pa.string()))
    )
    assert counts.tolist() == [len(tokenizer.tokenize(text)) for text in texts]


def test_counts_document_tokens_using_model_file(spark):
    model_file = resolve_tokenizer_file("piece_bpe_32k.model")
    texts = [*EDGE_CASE_TEXTS, "  a   b▁c", generate_text(1, 30_000)]
    counts_df = with_token_counts(documents(spark, texts), model_file)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(unigram_lengths(model_file, texts))
    )
