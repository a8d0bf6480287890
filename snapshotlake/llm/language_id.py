"""Identify the language of documents with a byte-level convolutional network."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from snapshotlake.llm.byte_cnn import ByteCNN
from snapshotlake.llm.tables import stratified_sample, pack_row, with_struct_fields
from snapshotlake.llm.tasks import map_texts, configure_allocators, encode_utf8
from snapshotlake.llm.texts import Texts, struct_column

UNDETERMINED = "und"

_MODEL_SCHEMA = "languages array<string>, network binary"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteCNN | None = None


def train_language_model(
    labeled_df: DataFrame,
    sample_rows: int = 16_000,
    excerpt_bytes: int = 512,
    steps: int = 600,
) -> LanguageModel:
    """Train on the (text, lang) rows that have a non-null language and at least one letter.

    Training runs in a single task on at most ``sample_rows`` rows, stratified evenly by language.
    Each row contributes ``excerpt_bytes`` bytes starting at a pseudorandom offset.
    """
    valid_df = labeled_df.where(col("lang").isNotNull() & _has_letter())
    num_offsets = greatest(octet_length("text") - excerpt_bytes + 1, lit(1))
    start = pmod(F.hash("text"), num_offsets) + 1
    excerpts = valid_df.select(
        "lang",
        substring(encode_utf8("text"), start, excerpt_bytes).alias("text"),
        xxhash64("text").alias("draw"),
    )
    sample = stratified_sample(excerpts, "lang", col("draw"), sample_rows).repartition(
        1
    )
    model_row = sample.mapInArrow(partial(_fit, steps), _MODEL_SCHEMA).first()
    if model_row is None:
        return LanguageModel()
    return LanguageModel(
        tuple(model_row.languages), ByteCNN.from_bytes(model_row.network)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is untrained. Ties are broken alphabetically by language.
    """
    return with_struct_fields(documents, _predict_language(model))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents whose predicted language scores at least ``min_score``.

    Rows are returned unchanged. An untrained model drops only the texts that contain no letters.
    """
    if model.network is None:
        return documents.where(_has_letter())
    scored = documents.where(_has_letter()).select(
        pack_row(), _predict_language(model).alias("found")
    )
    return scored.where(col("found.score") >= min_score).select("row.*")


def _fit(steps: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (all_batches := list(batches)):
        return
    sample = pa.concat_batches(all_batches).sort_by(
        [("draw", "ascending"), ("lang", "ascending")]
    )
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    configure_allocators()
    network = ByteCNN.trained(Texts.of(sample["text"]).lowered(), labels, steps)
    yield pa.record_batch(
        {"languages": [languages.tolist()], "network": [network.to_bytes()]}
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    labels = pa.array([UNDETERMINED, *model.languages], pa.string())

    def predict(texts: Texts) -> pa.Array:
        # Empty texts have zero probability for every language, so argmax selects UNDETERMINED.
        probs = np.zeros((len(texts), len(labels)))
        if model.network is not None:
            probs[:, 1:] = model.network.classify(texts.lowered())
        scores = probs.max(axis=1).round(6).clip(0, 1)
        return struct_column(lang_pred=labels.take(probs.argmax(axis=1)), score=scores)

    valid_text = when(_has_letter(), col("text"))
    return map_texts(predict, "struct<lang_pred: string, score: double>", valid_text)
