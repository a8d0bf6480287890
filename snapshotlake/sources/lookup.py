"""Copies of a dated table optimized for key lookups, as a substitute for a database index."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from snapshotlake.operators.narrowing import WantedKeys
from snapshotlake.sources.layers import Layer, LayeredTable
from snapshotlake.sources.scratch import create_local_dataframe


class LookupTable(LayeredTable):
    """A table hash-partitioned by ``key``, with each file sorted by ``key`` and ``day``.

    A lookup lists and reads only the matching partition of each layer, and Parquet min/max
    statistics then skip the row groups and pages of other keys. ``grain`` is the upsert key.
    Writes scan their input several times, so it should already be materialized in storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        grain: Sequence[str],
        key: str,
        day: str,
    ):
        super().__init__(spark, path, schema, grain)
        self.key = key
        self.day = day

    def days(self) -> list[date]:
        """Return the dates that have rows, based on the layer metadata recorded at write time."""
        return sorted(
            {
                date.fromisoformat(day)
                for layer in self.layers()
                for day in layer["days"]
            }
        )

    def get(self, value: int | str) -> DataFrame:
        """Return the rows for a single key value."""
        return self.candidates(WantedKeys([value]))

    def candidates(self, key_filter: WantedKeys) -> DataFrame:
        """Return a superset of the rows matching ``key_filter``, to join with lookup requests."""
        if key_filter.values is None:
            return self.read()
        key_schema = StructType([self.schema[self.key]])
        keys_df = create_local_dataframe(
            self.spark, list(zip(key_filter.values)), key_schema
        )
        hashes = [value for (value,) in keys_df.select(xxhash64(self.key)).collect()]
        layer_dfs = (self._scan_folders(layer, hashes) for layer in self.layers())
        return self._newest([key_filter.narrow(df, self.key) for df in layer_dfs])

    def _write(self, rows: DataFrame, folder: str) -> dict:
        """Write a layer with one key range per file, splitting hot keys across multiple files."""
        counts_by_day = dict(rows.groupBy(self.day).count().collect())
        num_partitions = folders_for(sum(counts_by_day.values()))
        sort_cols = ["key_hash", self.key, self.day]
        hashed_df = rows.withColumn(
            "key_hash", pmod(xxhash64(self.key), lit(num_partitions))
        )
        partitioned_df = hashed_df.repartitionByRange(*sort_cols, F.hash(*rows.columns))
        writer = partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            "key_hash"
        )
        writer.option("partitionOverwriteMode", "static").parquet(folder, "overwrite")
        return {"folders": num_partitions, "days": list(map(str, counts_by_day))}

    def _scan_folders(self, layer: Layer, hashes: Sequence[int]) -> DataFrame:
        paths = {
            f"{self._folder(layer)}/key_hash={value % layer['folders']}"
            for value in hashes
        }
        return self.spark.read.schema(self.schema).parquet(
            *filter(self._storage.exists, paths)
        )


def folders_for(rows: int) -> int:
    """Return the number of hash partitions for a row count.

    Partition count and size both scale with the square root of the row count: a billion rows
    yield about a thousand partitions of a million rows each.
    """
    return math.isqrt(rows) // 32 + 1
