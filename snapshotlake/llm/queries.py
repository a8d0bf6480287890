"""Run the corpus operators with their production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from snapshotlake.llm.byte_repeats import remove_repeated_bytes
from snapshotlake.llm.class_model import score_documents, train_class_model
from snapshotlake.llm.decontamination import find_leaks
from snapshotlake.llm.language_id import identify_language, train_language_model
from snapshotlake.llm.near_duplicates import SimilarityRule, near_duplicate_groups
from snapshotlake.llm.packing import pack_best_fit
from snapshotlake.llm.quality import score_quality, train_quality_model
from snapshotlake.llm.token_counts import with_token_counts
from snapshotlake.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_file
from snapshotlake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from snapshotlake.llm.word_repeats import remove_repeated_words
from snapshotlake.sources.inputs import input_path, repartition_small_scan

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model fit on 6/7 of them."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = train_class_model(documents.where("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    count_columns = ("n_tokens", "n_known", train_tokens)
    score_columns = ("base_score", "score", "perplexity")
    return score_documents(documents, model).select(
        "doc_id", "held_out", *count_columns, *score_columns
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word windows and return each document's counts and remaining-text hash."""
    normalized_remainder = trim(regexp_replace("remainder", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_words(_read_documents(spark, data_dir), width=35).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2(normalized_remainder, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by rule or by its host's link-graph position."""
    pages = spark.read.parquet(input_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    return classify_urls(pages, URL_RULES).drop("url", "html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter result."""
    documents = _read_documents(spark, data_dir)
    model = train_quality_model(
        documents, spark.read.parquet(input_path(data_dir, "labels"))
    )
    return score_quality(documents, model).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte windows and return each document's counts and remaining-text hash."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), width=400).select(
        "doc_id",
        (length("remainder") + _total_span_length()).alias("n_bytes"),
        _total_span_length().alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their five-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityRule(percent=85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    benchmark = spark.read.parquet(input_path(data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of at most 2,048 tokens."""
    return pack_best_fit(
        tokenize_with_checksums(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into pieces with the production tokenizer and add a CRC-32 of the token ids."""
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and in unigram tokens."""
    counts_df = with_token_counts(
        _read_documents(spark, data_dir), resolve_tokenizer_file(COUNTING_VOCABULARY)
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    return counts_df.select("doc_id", n_bytes, "n_tokens")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 3/4 of the documents."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out(4)
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_language(documents.drop("lang"), model).drop("text")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    path = input_path(data_dir, "documents")
    return repartition_small_scan(
        spark.read.parquet(path).select("doc_id", "text", *more), path
    )


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold. Always false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _total_span_length() -> Column:
    return expr("aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)")
