"""Validate rows against named data quality rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    isnotnull,
    struct,
    when,
)

Rules = Mapping[str, Column]
"""Conditions by rule name. A row violates a rule if its condition is true; null counts as false."""


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint that must hold for the job to continue."""


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all rules."""
    return coalesce(*_violation_labels(rules))


def explode_violations(
    rows: DataFrame, rules: Rules, output_col: str = "rule"
) -> DataFrame:
    """Explode each row into one row per violated rule, with the rule name in ``output_col``."""
    return rows.withColumn(output_col, explode(array(*_violation_labels(rules)))).where(
        isnotnull(output_col)
    )


def require_key(rows: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise unless ``keys`` are non-null and unique, which Parquet tables do not enforce."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    invalid = rows.groupBy(*keys).count().where(f"count > 1 OR {has_null_key}")
    stats = invalid.agg(
        count("*").alias("keys"), F.min(struct(*keys)).alias("example")
    ).first()
    if stats["keys"]:
        raise ConstraintViolation(
            f"{table} has {stats['keys']} null or repeated keys, such as {stats.example.asDict()}"
        )


def _violation_labels(rules: Rules) -> list[Column]:
    return [when(is_violated, name) for name, is_violated in rules.items()]
