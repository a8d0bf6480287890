"""Quarantine tables for rejected rows, so that no data is silently dropped."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, to_json

from snapshotlake.schemas import STRING, struct
from snapshotlake.sources.table import Table

_SCHEMA = struct(reason=STRING, record=STRING, batch=STRING)
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Quarantine:
    """Stores rejected rows as JSON with a rejection reason, in one table per kind of row.

    Rows are partitioned by batch or date. Writing a batch again overwrites its partition, so
    reruns do not create duplicates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def read(self, kind: str) -> DataFrame:
        """Read the rejected rows of one kind as ``reason``, ``record`` and ``batch`` columns."""
        return self._table(kind).read()

    def records(self, kind: str, schema: str) -> DataFrame:
        """Read the rejected rows of one kind, parsed with ``schema``, and their ``reason``."""
        return self.read(kind).select(
            inline(array(from_json("record", schema))), "reason"
        )

    def put(self, kind: str, df: DataFrame, batch: str) -> int:
        """Quarantine a batch of rows with a ``reason`` column and return the row count."""
        entries_df = _to_quarantine_entries(df, lit(batch)).hint("rebalance")
        return (
            self._table(kind)
            .write(entries_df, covering=[(batch,)], regroup=False)
            .rows_written
        )

    def put_days(
        self, kind: str, df: DataFrame, date_col: str, days: Iterable[date] = ()
    ) -> int:
        """Quarantine rows by ``date_col``, overwriting all ``days``, and return the row count."""
        entries_df = _to_quarantine_entries(df, col(date_col).cast("string"))
        partitions = [(str(day),) for day in days]
        return self._table(kind).write(entries_df, covering=partitions).rows_written

    def _table(self, kind: str) -> Table:
        return Table(self._spark, f"{self._root}/{kind}", _SCHEMA, ["batch"])


def _to_quarantine_entries(df: DataFrame, batch_col: Column) -> DataFrame:
    record = F.struct(*(name for name in df.columns if name != "reason"))
    return df.select(
        "reason",
        to_json(record, _RECORD_JSON_OPTIONS).alias("record"),
        batch_col.alias("batch"),
    )
