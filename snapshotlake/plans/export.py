"""Sorted exports for consumers that read files sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from snapshotlake.functions.dates import calendar_day
from snapshotlake.operators.ordering import POSITION, write_sorted


def export_scores(scores: DataFrame, path: str) -> DataFrame:
    """Write the score history to a new directory, globally sorted by title, day and bucket.

    Returns the written rows with each row's ``position`` when the files are read in filename order.
    """
    sort_columns = [
        "anime_id",
        asc_nulls_last("load_day"),
        "score",
        "load_date",
        "votes",
        "percentage",
    ]
    exported_df = write_sorted(
        scores.withColumn("load_day", calendar_day("load_date")), sort_columns, path
    )
    return exported_df.selectExpr(
        f"{POSITION} AS position",
        "anime_id",
        "load_day",
        "score",
        "votes",
        "percentage",
    )
