"""Differences between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with the new minus old count as ``change``."""
    signed_df = old_df.withColumn("change", lit(-1)).unionByName(
        new_df.withColumn("change", lit(1))
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def classify_upsert_actions(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each key's upsert ``action`` as ``updated``, ``inserted`` or ``kept``."""
    tagged_keys_df = target_df.selectExpr(*keys, "true AS is_stored").union(
        source_df.selectExpr(*keys, "false")
    )
    return tagged_keys_df.groupBy(*keys).agg(
        expr(
            "CASE WHEN every(is_stored) THEN 'kept' WHEN some(is_stored) THEN 'updated'"
            " ELSE 'inserted' END AS action"
        )
    )
