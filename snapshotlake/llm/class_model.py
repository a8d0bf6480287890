"""Score documents with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Text is split on ASCII
whitespace, A-Z is lowercased, and an end token is appended to each document. Exchange clustering
assigns classes to *units*: every word frequent enough to be clustered by its contexts is its own
unit, with no cap on vocabulary size, while rare and out-of-vocabulary (OOV) words are bucketed into
shared units by suffix. All counts are computed over the full training corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from snapshotlake.llm.tables import Materializer, unpack_rows, pack_row, work_tables
from snapshotlake.llm.tasks import map_texts, iter_text_chunks, encode_utf8
from snapshotlake.llm.texts import (
    Texts,
    Words,
    binary_column,
    count_by_text,
    list_column,
    mix64,
    bounds_to_text_indices,
    chunk_by_size,
    struct_column,
    sum_by_text,
)
from snapshotlake.llm.word_classes import count_class_bigrams, exchange_classes
from snapshotlake.llm.word_contexts import (
    class_table,
    count_contexts,
    exchange_classes_distributed,
)
from snapshotlake.sources.scratch import materialize

# Unit ID layout: 0 is the end token, followed by the suffix buckets, then the individual words.
_END = 0
_ENDING_UNITS = 512
_ENDING_BYTES = 3
_FIRST_WORD = 1 + _ENDING_UNITS

# Word IDs are assigned independently in this many hash partitions, which leaves a few IDs unused.
_LANES = 4_096

# Full-vocabulary clustering is initialized by clustering this many words plus the suffix buckets.
_STARTING_WORDS = 1_535

# Absolute discount: subtracted from each known word's count and reserved for its class's OOV words.
_DISCOUNT = 0.6

# Longer words are never broadcast, which bounds the size of the broadcast vocabulary.
_MAX_LISTED_BYTES = 64
_CHUNK_BYTES = 2**22

_LISTED_TOKENS = (
    "struct<units: binary, log_counts: double, log_weights: double,"
    " unlisted: array<struct<place: int, word: binary>>>"
)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` has columns (word, count, unit), and ``unit_classes`` stores one byte per unit.
    ``transitions[a, b]`` is log10(P(class b | class a) / total token weight of class b). A known
    word's weight is its discounted count, and ``unseen`` holds the log10 weight of each class's
    OOV token.
    """

    vocabulary: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    unit_classes: np.ndarray
    transitions: np.ndarray
    unseen: np.ndarray


def train_class_model(
    documents: DataFrame,
    classes: int = 64,
    min_count: int = 2,
    broadcast_words: int = 2**18,
) -> ClassModel:
    """Train on the full ``text`` of every document. Null text counts as a single end token.

    Words that occur at least ``min_count`` times are clustered by their own contexts. The
    vocabulary and bigram counts stay in Spark tables; the driver holds each unit's class.
    ``broadcast_words`` works as in ``score_documents`` and does not affect the trained model.
    """
    spark = documents.sparkSession
    texts = documents.select(encode_utf8("text").alias("text"))
    counts_df = texts.mapInArrow(_count_words, "word binary, count bigint, ending int")
    with work_tables(spark) as keep_temp:
        words = keep_temp(
            counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        vocabulary = materialize(_numbered(words, min_count))
    total_words = vocabulary.agg(F.sum("count")).first()[0] or 0

    with work_tables(spark) as keep:
        with work_tables(spark) as keep_tokens:
            with work_tables(spark) as keep_temp:
                tokens = _encode_documents(
                    texts, vocabulary, broadcast_words, keep_temp, min_count
                )
                tokens = keep_tokens(tokens.select("units", "found"))
            contexts = keep(count_contexts(tokens, _unit_bigrams, total_words))

        groups = _initial_groups(vocabulary)
        bigrams = class_table(contexts, groups, int(groups.max()) + 1)
        initial_classes = exchange_classes(bigrams, classes).astype(
            np.min_scalar_type(classes - 1)
        )
        table = count_class_bigrams(bigrams, initial_classes, classes)
        unit_classes, table = exchange_classes_distributed(
            contexts, initial_classes[groups], table
        )

    rare_counts = vocabulary.where(col("unit") < _FIRST_WORD).groupBy("unit").count()
    type_counts = np.append(
        _collect_dense_array(rare_counts, _FIRST_WORD), groups[_FIRST_WORD:] != _END
    )
    num_documents = int(table[:, _END].sum())
    return ClassModel(
        vocabulary.drop("ending"),
        num_documents,
        int(table.sum()),
        int(type_counts.sum()) + (num_documents > 0),
        unit_classes,
        *_smooth_transitions(table, np.bincount(unit_classes, type_counts, classes)),
    )


def score_documents(
    documents: DataFrame, model: ClassModel, broadcast_words: int = 2**18
) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text,
    and ``base_score`` is its log10 probability under an add-one smoothed unigram model. Null text
    counts as a single end token.

    Counts for the ``broadcast_words`` most frequent words are broadcast. Only the remaining words
    go through a shuffle join with the vocabulary, so no common word becomes a hot key.
    """
    codes = model.unit_classes.astype(np.min_scalar_type(-len(model.unseen)))
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (codes, model.transitions, model.unseen)
    )
    class_scores = map_texts(
        lambda units, join_matches: _score_class_sequences(
            *model_bc.value, units, join_matches
        ),
        "struct<n_tokens: bigint, n_known: bigint, score: double>",
        "units",
        "found",
    )
    tokens = _encode_documents(
        documents, model.vocabulary, broadcast_words, materialize, codes=codes
    )
    scored = tokens.withColumn("parts", class_scores).select(
        "row", "log_counts", "log_weights", "parts.*"
    )

    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    log_counts = col("log_counts") + math.log10(model.documents + 1)
    score = col("score") + col("log_weights")
    metrics = struct(
        "n_tokens",
        (col("n_known") + int(model.documents > 0)).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
    return unpack_rows(scored.select("row", metrics.alias("added"))).drop("text")


def _numbered(words: DataFrame, min_count: int) -> DataFrame:
    """Add ``unit``: a unique ID if the word's count reaches ``min_count``, else its suffix unit."""
    bucket = pmod(xxhash64("word"), lit(_LANES)).cast("int")
    rank = row_number().over(Window.partitionBy(bucket).orderBy("word")) - 1
    is_frequent = col("count") >= min_count
    frequent_df = words.where(is_frequent).withColumn(
        "unit", _FIRST_WORD + rank * _LANES + bucket
    )
    return frequent_df.unionByName(
        words.where(~is_frequent).withColumn("unit", col("ending"))
    )


def _initial_groups(vocabulary: DataFrame) -> np.ndarray:
    """Map each unit to its group for the initial clustering. Unused unit IDs map to 0."""
    word_units_df = vocabulary.where(col("unit") >= _FIRST_WORD)
    unit_suffixes = word_units_df.select("unit", col("ending").cast("short")).toArrow()
    units, suffixes = (column.to_numpy() for column in unit_suffixes)
    groups = np.zeros(units.max(initial=_ENDING_UNITS) + 1, np.int16)
    groups[:_FIRST_WORD] = np.arange(_FIRST_WORD)
    groups[units] = suffixes
    top_units = _get_most_frequent_words(word_units_df, _STARTING_WORDS)[
        "unit"
    ].to_numpy()
    groups[top_units] = _FIRST_WORD + np.arange(len(top_units))
    return groups


def _encode_documents(
    documents: DataFrame,
    vocabulary: DataFrame,
    limit: int,
    keep: Materializer,
    min_count: int = 1,
    codes: np.ndarray | None = None,
) -> DataFrame:
    """Encode documents as unit IDs, using the words that occur at least ``min_count`` times.

    Up to ``limit`` words are looked up map-side, and the rest are resolved by a join. Each ``row``
    gets ``units`` and ``found`` for ``_unpack_sequences``, plus the summed log counts and log
    weights of the matched words. If ``codes`` (a narrow signed integer per unit) is given,
    ``units`` holds those codes instead of unit IDs.
    """
    vocabulary = vocabulary.where(col("count") >= min_count).select(
        "word", "count", "unit"
    )
    encode = partial(
        _encode_with_vocabulary,
        _sort_by_hash(_get_most_frequent_words(vocabulary, limit)),
        codes,
    )
    encoded_col = map_texts(
        encode, _LISTED_TOKENS, "row.text", chunk_bytes=_CHUNK_BYTES
    )
    encoded_df = documents.select(pack_row()).withColumn("parts", encoded_col)
    row_without_text = col("row").withField("text", lit("")).alias("row")
    row_id = monotonically_increasing_id().alias("id")
    encoded_df = keep(encoded_df.select(row_without_text, row_id, "parts.*"))
    matches_df = (
        encoded_df.select("id", inline("unlisted"))
        .join(vocabulary, "word")
        .selectExpr("id", "shiftleft(bigint(place), 32) + unit AS found", "count")
        # A document's words are spread across all partitions, so partial aggregation would not help.
        .repartition("id")
        .groupBy("id")
        .agg(
            collect_list("found").alias("found"),
            F.sum(log10(col("count") + 1)).alias("more_counts"),
            F.sum(log10(col("count") - _DISCOUNT)).alias("more_weights"),
        )
    )
    return encoded_df.join(matches_df, "id", "left").select(
        "row",
        "units",
        "found",
        (col("log_counts") + zeroifnull("more_counts")).alias("log_counts"),
        (col("log_weights") + zeroifnull("more_weights")).alias("log_weights"),
    )


def _encode_with_vocabulary(
    listed: pa.Table, codes: np.ndarray | None, texts: Texts
) -> pa.Array:
    """Encode texts as units. Words not in ``listed`` are marked OOV and returned for the join."""
    words = texts.lowered().words()
    encoded = words.strings().dictionary_encode()
    distinct_words = encoded.dictionary
    type_ids = encoded.indices.to_numpy()
    indices = _lookup_word_indices(distinct_words, listed)
    counts, units = (
        np.append(listed[name].to_numpy(), 0)[indices] for name in ("count", "unit")
    )
    units = np.where(indices < 0, _suffix_units(distinct_words), units).astype(np.int32)
    units = units if codes is None else codes[units]
    units = np.where(indices < 0, -units, units)[type_ids]
    log_weights = np.log10(
        counts - _DISCOUNT, out=np.zeros(len(counts)), where=counts > 0
    )

    unmatched = np.flatnonzero(units < 0)
    bounds = np.searchsorted(unmatched, words.bounds)
    unmatched_entries = struct_column(
        place=(unmatched - words.bounds[bounds_to_text_indices(bounds)]).astype(
            np.int32
        ),
        word=distinct_words.take(type_ids[unmatched]).cast(pa.binary()),
    )
    return struct_column(
        units=binary_column(units, words.bounds * units.itemsize).cast(pa.binary()),
        log_counts=sum_by_text(np.log10(counts + 1)[type_ids], words.bounds),
        log_weights=sum_by_text(log_weights[type_ids], words.bounds),
        unlisted=list_column(bounds, unmatched_entries),
    )


def _unpack_sequences(
    packed: Texts, join_matches: pa.Array, codes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unit ID (or code) and the text bounds.

    Unmatched words get the negated ID (or code) of their suffix unit.
    """
    stored = packed.data.view(np.int32 if codes is None else codes.dtype)
    units = stored.astype(np.int64)
    bounds = packed.bounds // stored.itemsize
    positions, joined_units = np.divmod(join_matches.flatten().to_numpy(), 2**32)
    starts = np.repeat(
        bounds[:-1], pc.list_value_length(join_matches).fill_null(0).to_numpy()
    )
    units[starts + positions] = joined_units if codes is None else codes[joined_units]
    return units, bounds


def _score_class_sequences(
    codes: np.ndarray,
    transitions: np.ndarray,
    unseen: np.ndarray,
    packed: Texts,
    join_matches: pa.Array,
) -> pa.Array:
    """Count and score each text's tokens, excluding the weights of known words."""
    signed_classes, bounds = _unpack_sequences(packed, join_matches, codes)
    classes = np.abs(signed_classes)
    token_bounds = bounds + np.arange(len(bounds))
    transition_scores = sum_by_text(
        transitions[_bigrams(classes, bounds)], token_bounds
    )
    return struct_column(
        n_tokens=np.diff(token_bounds),
        n_known=count_by_text(signed_classes > 0, bounds),
        score=transition_scores
        + sum_by_text(unseen[classes] * (signed_classes < 0), bounds),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts along with each word's suffix unit."""
    for batch in batches:
        chunks = iter_text_chunks([batch], _CHUNK_BYTES)
        chunk_counts = [
            pc.value_counts(texts.lowered().words().strings()) for texts in chunks
        ]
        entries = pa.concat_arrays(chunk_counts)
        encoded = entries.field("values").dictionary_encode()
        words = encoded.dictionary
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals, encoded.indices.to_numpy(), entries.field("counts").to_numpy()
        )
        columns = {
            "word": words.cast(pa.binary()),
            "count": totals,
            "ending": _suffix_units(words),
        }
        yield pa.record_batch(columns)


def _unit_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        packed = Texts.of(batch["units"])
        for rows in chunk_by_size(np.diff(packed.bounds), _CHUNK_BYTES):
            units, bounds = _unpack_sequences(packed[rows], batch["found"][rows])
            yield _bigrams(np.abs(units), bounds)


def _bigrams(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous, current) values for all tokens, with an end token after each text."""
    sequence = np.insert(values, bounds, _END)
    return sequence[:-1], sequence[1:]


def _suffix_units(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        suffixes = (
            suffixes << 8
            | texts.data[np.maximum(texts.bounds[1:] - i, texts.bounds[:-1])]
        )
    return (1 + mix64(suffixes) % _ENDING_UNITS).astype(np.int32)


def _hashes(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    word_bounds = np.arange(len(words) + 1)
    return Words(texts.data, texts.bounds[:-1], texts.bounds[1:], word_bounds).hashes()


def _sort_by_hash(listed: pa.Table) -> pa.Table:
    """Sort the vocabulary by ``hash`` so tasks can binary search it without building an index."""
    words = listed["word"].combine_chunks().cast(pa.large_binary())
    columns = {"word": words, "hash": _hashes(words), "count": listed["count"]}
    return pa.table(columns | {"unit": listed["unit"]}).sort_by("hash").combine_chunks()


def _lookup_word_indices(words: pa.Array, listed: pa.Table) -> np.ndarray:
    """Return each word's index in ``listed``, or -1. Hash collisions fall back to the join."""
    indices = np.full(len(words), -1)
    hashes = _hashes(words)
    keys = listed["hash"].to_numpy()
    order = np.argsort(hashes)
    positions = np.searchsorted(keys, hashes[order])
    is_hit = (positions < len(keys)) & (
        np.append(keys, np.uint64(0))[positions] == hashes[order]
    )
    order = order[is_hit]
    positions = positions[is_hit]
    matches = np.flatnonzero(
        pc.equal(listed["word"].take(positions), words.take(order)).to_numpy()
    )
    indices[order[matches]] = positions[matches]
    return indices


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` most frequent words, using a count cutoff to avoid a full sort."""
    eligible_df = vocabulary.where(length("word") <= _MAX_LISTED_BYTES)
    histogram = eligible_df.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > limit
    ]
    return (
        eligible_df.where(col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .sort_by("word")
    )


def _collect_dense_array(df: DataFrame, size: int) -> np.ndarray:
    """Collect (index, value) rows into a dense array. Indices must be less than ``size``."""
    indices, values = (column.to_numpy() for column in df.toArrow())
    return np.bincount(indices, values, size).astype(np.float64, copy=False)


def _smooth_transitions(
    table: np.ndarray, type_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``transitions`` and ``unseen`` from class bigram counts and word types per class.

    Transitions are interpolated with the class frequencies using Witten-Bell smoothing.
    """
    class_counts = table.sum(axis=0)
    priors = (class_counts + 1) / (class_counts.sum() + len(class_counts))
    num_successors = np.maximum((table > 0).sum(axis=1, keepdims=True), 1)
    probs = (table + num_successors * priors) / (
        table.sum(axis=1, keepdims=True) + num_successors
    )
    weights = class_counts + 1
    weights[_END] = 1
    return np.log10(probs / weights), np.log10(_DISCOUNT * type_counts + 1)
