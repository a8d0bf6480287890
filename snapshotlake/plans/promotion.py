"""Validation rules and transformations that promote staged rows to history states or reject them.

These functions only transform DataFrames; ``warehouse`` applies them to stored tables.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import ArrayType, DataType

from snapshotlake.functions.dates import is_invalid_date, parse_date_prefix
from snapshotlake.operators.documents import with_parsed_json
from snapshotlake.operators.rules import Rules, first_violated_rule
from snapshotlake.schemas import (
    COUNTER_KEY,
    COUNTERS,
    SCORE_KEY,
    STORED_BUCKET,
    STORED_COUNTERS,
    TITLE_KEY,
    struct,
)

AIRED_COLUMNS = ("aired_from", "aired_to")

ARRIVAL_COLUMN = "_arrival"
"""Optional staging column whose values increase in stream arrival order."""

_DEDUP_ORDER_COLUMNS = (
    "load_date",
    "status",
    "rating",
    "score",
    "favorites",
    *AIRED_COLUMNS,
)

# SQL predicates on a parsed ``document`` and on a single histogram ``bucket``.
HAS_INVALID_COUNTER = " OR ".join(f"document.{name} IS NULL" for name in COUNTERS)
IS_INVALID_BUCKET = " OR ".join(f"bucket.{name} IS NULL" for name in STORED_BUCKET)
HAS_INVALID_BUCKET = f"exists(document.scores, bucket -> {IS_INVALID_BUCKET})"


def get_dedup_order(states: DataFrame) -> list[str]:
    """Return the ascending sort columns used to deduplicate states that share a new key.

    The earliest row is kept, with the other columns as tiebreakers. Streaming uses arrival order
    instead, both within and across batches, so results do not depend on batch boundaries.
    """
    return _arrival_columns(states) or [
        name for name in _DEDUP_ORDER_COLUMNS if name in states.columns
    ]


def whole_document_rules() -> Rules:
    """Return the rules a parsed document must pass for all its states to be accepted."""
    counter_rules = _value_rules("document", COUNTERS)
    return {
        **_document_rules(),
        **counter_rules,
        "a bucket is unfit": expr(HAS_INVALID_BUCKET),
    }


def title_rules() -> Rules:
    """Return the rules a staged row must pass to be added to the title history."""
    return {
        **{f"{name} is null": isnull(name) for name in TITLE_KEY},
        **{f"{name} is not a date": is_invalid_date(name) for name in AIRED_COLUMNS},
    }


def title_states(staged_df: DataFrame) -> DataFrame:
    """Return the valid staged titles, cast to the history table's column types."""
    date_columns = {name: parse_date_prefix(name) for name in AIRED_COLUMNS}
    valid_df = staged_df.where(first_violated_rule(title_rules()).isNull())
    return valid_df.withColumns(
        {**date_columns, "favorites": col("favorites").cast("bigint")}
    )


def refused_titles(staged_df: DataFrame) -> DataFrame:
    """Return the staged titles that fail validation, each with a ``reason``."""
    return _get_rejected_rows(staged_df, title_rules())


def counter_states(unfolded: DataFrame) -> DataFrame:
    """Return the counter state of each document with an ID and six valid counters."""
    counter_columns = [f"document.{name}" for name in COUNTERS]
    states = unfolded.select(
        "anime_id", *counter_columns, "load_date", *_arrival_columns(unfolded)
    )
    return states.dropna(subset=COUNTER_KEY)


def refused_counters(unfolded: DataFrame) -> DataFrame:
    """Return the staged rows with no valid counter state, each with a ``reason``."""
    rules = {**_document_rules(), **_value_rules("document", COUNTERS)}
    return _get_rejected_rows(unfolded.where("is_faulty"), rules).drop(
        "document", "is_faulty"
    )


def bucket_states(unfolded: DataFrame) -> DataFrame:
    """Return the state of each histogram bucket with an ID and three valid values."""
    columns = [
        "anime_id",
        "inline(document.scores)",
        "load_date",
        *_arrival_columns(unfolded),
    ]
    return unfolded.selectExpr(*columns).dropna(subset=SCORE_KEY)


def refused_buckets(unfolded: DataFrame) -> DataFrame:
    """Return unparseable documents and rejected buckets, with raw ``text`` and a ``reason``."""
    buckets = (
        unfolded.where("is_faulty")
        .selectExpr("*", "from_json(scores, 'scores ARRAY<STRING>').scores AS texts")
        .selectExpr("*", "posexplode_outer(document.scores) AS (pos, bucket)")
        .where("pos IS NOT NULL OR document IS NULL")
    )
    rules = {**_document_rules(), **_value_rules("bucket", STORED_BUCKET)}
    text_expr = "IF(pos IS NULL, scores, get(texts, pos)) AS text"
    return _get_rejected_rows(buckets, rules).selectExpr(
        "anime_id", "load_date", "pos", text_expr, "reason"
    )


@dataclass(frozen=True)
class DocumentPart:
    """The part of a statistics document that feeds one history table."""

    history: str
    fields: Mapping[str, DataType]
    is_unfit: str
    states: Callable[[DataFrame], DataFrame]
    refused: Callable[[DataFrame], DataFrame]


COUNTER_PART = DocumentPart(
    "counters", STORED_COUNTERS, HAS_INVALID_COUNTER, counter_states, refused_counters
)
HISTOGRAM_PART = DocumentPart(
    "scores",
    {"scores": ArrayType(struct(**STORED_BUCKET))},
    HAS_INVALID_BUCKET,
    bucket_states,
    refused_buckets,
)
ALL_PARTS = (COUNTER_PART, HISTOGRAM_PART)


def unfold(
    staged_df: DataFrame, parts: Sequence[DocumentPart] = ALL_PARTS
) -> DataFrame:
    """Parse the requested parts of each staged JSON string into a typed ``document``.

    The raw JSON accounts for most of a row's size, so it is kept only where ``is_faulty`` is true.
    """
    fields = {
        name: data_type for part in parts for name, data_type in part.fields.items()
    }
    is_invalid = " OR ".join(
        ["anime_id IS NULL", "document IS NULL", *(p.is_unfit for p in parts)]
    )
    return (
        with_parsed_json(staged_df, "document", "scores", struct(**fields))
        .withColumn("is_faulty", expr(f"({is_invalid}) IS TRUE"))
        .withColumn("scores", expr("IF(is_faulty, scores, NULL)"))
    )


def _arrival_columns(df: DataFrame) -> list[str]:
    return [ARRIVAL_COLUMN] if ARRIVAL_COLUMN in df.columns else []


def _document_rules() -> dict[str, Column]:
    return {
        "anime_id is null": isnull("anime_id"),
        "not a JSON object": isnull("document"),
    }


def _value_rules(struct_column: str, fields: Sequence[str]) -> dict[str, Column]:
    return {
        f"{name} is not a number in range": isnull(f"{struct_column}.{name}")
        for name in fields
    }


def _get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    return (
        df.withColumn("reason", first_violated_rule(rules))
        .where("reason IS NOT NULL")
        .drop(ARRIVAL_COLUMN)
    )
